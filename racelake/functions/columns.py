"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and behave the same whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Status texts that count as a crash ending a race.
CRASH_STATUSES = ("Accident", "Collision", "Spun off")
# "Finished", or classified some laps down: "+1 Lap", "+3 Laps".
CLASSIFIED_PATTERN = r"^(Finished|\+[1-9][0-9]* Laps?)\z"
# A calendar date written as yyyy-mm-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Pit-stop durations: seconds "23.456", or minutes "1:02.345".
DURATION_PATTERN = r"^(?:([0-9]+):([0-9]{2})|([0-9]+))\.([0-9]{3})\z"
# Lap times: "1:28.500".
LAP_TIME_PATTERN = r"^([0-9]+):([0-9]{2})\.([0-9]{3})\z"

# Numbers as people write them; Spark's plain cast would also accept "10d", "0x1p3" and "NaN".
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_cast(c: str | Column, type_name: str) -> Column:
    """Cast text to a type, giving NULL for anything that is not a valid value.

    Surrounding spaces are ignored.  Dates must be written yyyy-mm-dd and name
    a real day; Spark's plain cast would also accept "2019" or "2019-02".
    Numbers consist of digits, with a sign, a point and an exponent if need be.
    """
    t = F.trim(col(c))
    if type_name == "date":
        return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(type_name))


def exact_sum(c: str | Column) -> Column:
    """The sum of decimal amounts, 0 for none: the same whatever the order in which rows are added."""
    return F.coalesce(F.sum(col(c).try_cast("decimal(28,9)")), F.lit(0)).cast("double")


def full_name(first: str | Column, last: str | Column) -> Column:
    """Given and family name joined by a space; NULL if either is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def age_in_years(on: str | Column, born: str | Column) -> Column:
    """Whole years between two dates, on a mean Gregorian year of 365.2425 days."""
    return F.floor(F.datediff(col(on), col(born)) / F.lit(365.2425)).cast("int")


def position_points(position: str | Column) -> Column:
    """Calculated points: 10 for a win down to 1 for tenth."""
    return (F.lit(11) - col(position)).cast("int")


def load_stamp(as_of: _dt.date | str | None = None) -> Column:
    """The load date of a run: a fixed date for repeatable runs, else today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def stamp_lineage(df: DataFrame, source: str = "", as_of=None,
                  date_col: str = "loaddate") -> DataFrame:
    """Add the run's source label and load date."""
    return df.withColumns({"source": F.lit(source).cast("string"),
                           date_col: load_stamp(as_of)})


def is_classified(status: str | Column) -> Column:
    """Finished, or classified some laps down."""
    return col(status).rlike(CLASSIFIED_PATTERN)


def is_retirement(status: str | Column) -> Column:
    """Any other non-NULL status: the car did not finish."""
    s = col(status)
    return s.isNotNull() & ~s.rlike(CLASSIFIED_PATTERN)


def duration_ms(text: str | Column) -> Column:
    """Pit-stop duration text in milliseconds; NULL for any other form."""
    t = col(text)
    ok = t.rlike(DURATION_PATTERN)
    minutes = F.regexp_extract(t, DURATION_PATTERN, 1)
    seconds_m = F.regexp_extract(t, DURATION_PATTERN, 2)
    seconds_s = F.regexp_extract(t, DURATION_PATTERN, 3)
    millis = F.regexp_extract(t, DURATION_PATTERN, 4)
    total = F.when(
        minutes != "",
        minutes.try_cast("bigint") * 60000 + seconds_m.try_cast("bigint") * 1000,
    ).otherwise(seconds_s.try_cast("bigint") * 1000) + millis.try_cast("bigint")
    return F.when(ok, total)


def lap_ms(text: str | Column) -> Column:
    """Lap time 'M:SS.mmm' in milliseconds; NULL for any other form."""
    t = col(text)
    ok = t.rlike(LAP_TIME_PATTERN)
    total = (F.regexp_extract(t, LAP_TIME_PATTERN, 1).try_cast("bigint") * 60000
             + F.regexp_extract(t, LAP_TIME_PATTERN, 2).try_cast("bigint") * 1000
             + F.regexp_extract(t, LAP_TIME_PATTERN, 3).try_cast("bigint"))
    return F.when(ok, total)
