"""Declared schemas: the JSON payloads we read and the tables we write.

Every JSON leaf of the racing API is text, so every leaf is declared as a
string; typing happens in the processing layer.  Field names are case
sensitive and follow the payload spelling.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(*fields: str | tuple[str, T.DataType]) -> T.StructType:
    out = []
    for f in fields:
        if isinstance(f, tuple):
            out.append(T.StructField(f[0], f[1], True))
        else:
            out.append(T.StructField(f, S, True))
    return T.StructType(out)


LOCATION = _struct("lat", "long", "locality", "country")

SEASON = _struct("season", "url")
CIRCUIT = _struct("circuitId", "url", "circuitName", ("Location", LOCATION))
CONSTRUCTOR = _struct("constructorId", "url", "name", "nationality")
DRIVER = _struct(
    "driverId", "permanentNumber", "code", "url", "givenName", "familyName",
    "dateOfBirth", "nationality",
)
RACE_CIRCUIT = _struct("circuitId", "url", "circuitName", ("Location", LOCATION))
RACE = _struct(
    "season", "round", "url", "raceName", ("Circuit", RACE_CIRCUIT), "date", "time",
)
RESULT = _struct(
    "number", "position", "positionText", "points",
    ("Driver", DRIVER),
    ("Constructor", CONSTRUCTOR),
    "grid", "laps", "status",
    ("Time", _struct("millis", "time")),
    ("FastestLap", _struct("rank", "lap", ("Time", _struct("time")),
                           ("AverageSpeed", _struct("units", "speed")))),
)
PITSTOP = _struct("driverId", "lap", "stop", "time", "duration")
RESULT_RACE = _struct("season", "round", ("Results", T.ArrayType(RESULT)))
PITSTOP_RACE = _struct("season", "round", ("PitStops", T.ArrayType(PITSTOP)))


class Entity:
    """One API collection: where its records sit inside the envelope."""

    def __init__(self, name: str, table: str, response_table: str, element: T.StructType,
                 request_keys: tuple[str, ...] = ()):
        self.name = name
        self.table = table                  # name of the records' container object
        self.array = response_table         # name of the records array
        self.element = element
        self.request_keys = request_keys

    @property
    def envelope(self) -> T.StructType:
        inner = _struct((self.array, T.ArrayType(self.element)))
        return _struct(("MRData", _struct("limit", "offset", "total", (self.table, inner))))

    @property
    def path(self) -> str:
        return f"MRData.{self.table}.{self.array}"


ENTITIES = {
    "seasons": Entity("seasons", "SeasonTable", "Seasons", SEASON),
    "circuits": Entity("circuits", "CircuitTable", "Circuits", CIRCUIT),
    "constructors": Entity("constructors", "ConstructorTable", "Constructors", CONSTRUCTOR),
    "drivers": Entity("drivers", "DriverTable", "Drivers", DRIVER),
    "races": Entity("races", "RaceTable", "Races", RACE, ("season",)),
    "results": Entity("results", "RaceTable", "Races", RESULT_RACE, ("race_year", "round")),
    "pitstops": Entity("pitstops", "RaceTable", "Races", PITSTOP_RACE, ("race_year", "round")),
}

# Landed response tables, by entity.
RESPONSE_TABLES = {
    "seasons": "season_responses",
    "circuits": "circuit_responses",
    "constructors": "constructor_responses",
    "drivers": "driver_responses",
    "races": "race_responses",
    "results": "result_responses",
    "pitstops": "pitstop_responses",
}


_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
          "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampType(),
          "boolean": T.BooleanType()}


def ddl(columns: str) -> T.StructType:
    """A flat schema from "name type, name type, ..." (no session needed)."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


RAW = {
    "seasons": ddl("season string, source string, loaddate date"),
    "circuits": ddl("circuitref string, url string, circuitName string, latitude string, "
                    "longitude string, locality string, country string, source string, "
                    "loaddate date"),
    "constructors": ddl("constructorref string, constructorname string, nationality string, "
                        "source string, loaddate date"),
    "drivers": ddl("driverref string, firstname string, lastname string, dateOfBirth string, "
                   "nationality string, source string, loaddate date"),
    "races": ddl("race_year string, round string, raceName string, race_date string, "
                 "circuitId string, circuitName string, source string, loaddate date"),
    "race_results": ddl(
        "number string, position string, grid string, laps string, status string, "
        "points string, driverref string, drivercode string, driverfirstname string, "
        "driverlastname string, driverdob string, drivernationality string, "
        "constructorref string, constructorname string, laptime_time string, "
        "laptime_millis string, fastestlap_avgspeed_kph string, fastestlap_rank string, "
        "fastestlap_lap string, fastestlap_time string, race_year string, round string, "
        "source string, loaddate date"),
    "pitstops": ddl("driverId string, lap string, stop string, time string, duration string, "
                    "race_year string, round string, source string, loaddate date"),
}

PROCESSED = {
    "seasons": ddl("season int, source string, load_date date"),
    "circuits": ddl("circuitref string, circuitName string, latitude string, longitude string, "
                    "locality string, country string, source string, load_date date"),
    "constructors": ddl("constructorref string, constructorname string, nationality string, "
                        "source string, load_date date"),
    "drivers": ddl("driverref string, drivername string, dateOfBirth string, "
                   "nationality string, source string, load_date date"),
    "races": ddl("race_year int, round int, race_name string, race_date date, "
                 "circuitId string, source string, load_date date"),
    "race_results": ddl(
        "number int, position int, grid int, laps int, status string, points double, "
        "driverref string, driverfirstname string, driverlastname string, "
        "drivernationality string, driverdob date, constructorref string, "
        "constructorname string, laptime_time string, laptime_millis bigint, "
        "fastestlap_avgspeed_kph double, fastestlap_rank int, fastestlap_lap int, "
        "fastestlap_time string, race_year int, round int, load_date date"),
    "pitstops": ddl("driverref string, lap int, stop int, time string, duration string, "
                    "race_year int, round int, source string, load_date date"),
}

PRESENTATION = {
    "race_results_accidents": ddl(
        "race_year int, round int, race_date date, circuitref string, circuitName string, "
        "locality string, country string, driverref string, drivername string, "
        "drivernationality string, age int, driver_position int, grid int, status string, "
        "constructorref string, constructorname string"),
    "driver_standings": ddl(
        "race_year int, round int, driverref string, drivername string, position int, "
        "calculated_points int, constructorname string"),
}

# Partition columns of the partitioned tables.  A race has too few rows for a
# partition of its own: files would grow in number with the races.
PARTITIONS = {
    ("raw", "races"): ("race_year",),
    ("raw", "race_results"): ("race_year",),
    ("raw", "pitstops"): ("race_year",),
    ("processed", "race_results"): ("race_year",),
    ("processed", "pitstops"): ("race_year",),
}


def response_schema(entity: str) -> T.StructType:
    """Columns of a landed response table: the landing, its request keys, the response."""
    keys = {"races": ("season",), "results": ("race_year", "round"),
            "pitstops": ("race_year", "round")}.get(entity, ())
    return T.StructType([T.StructField("response_id", T.LongType(), True),
                         *[T.StructField(k, S, True) for k in keys],
                         T.StructField("url", S, True),
                         T.StructField("status", T.IntegerType(), True),
                         T.StructField("body", S, True),
                         T.StructField("fetched_at", T.TimestampType(), True)])
