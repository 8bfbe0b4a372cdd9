"""One clean row per driver, whatever spelling the landed pages use for keys and names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.plans import ingest

LISTED, ENTRY, STOP = 0, 1, 2
FIELDS = ("drivername", "dateOfBirth", "nationality")


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC")


def _clean(column: str) -> Column:
    return F.nullif(F.trim(_composed(F.col(column))), F.lit(""))


def conformed_drivers(drivers: DataFrame, results: DataFrame, pitstops: DataFrame) -> DataFrame:
    """One row per driver key found in the raw drivers, results or pit stops.

    Texts are composed (NFC), trimmed and NULL when empty; keys are lower-cased
    too.  Name, birth date and nationality are each the most frequent value in
    the driver pages, or else in the results; ties go to the least value.
    Equal rows are counted first, so Python sees each different row once.
    """
    none = F.lit(None).cast("string")
    columns = ("driverref", "first", "last", "born", "nationality")
    inputs = (
        (LISTED, drivers, ("driverref", "firstname", "lastname", "dateOfBirth", "nationality")),
        (ENTRY, results, ("driverref", "driverfirstname", "driverlastname", "driverdob", "drivernationality")),
        (STOP, pitstops, ("driverId", None, None, None, None)))
    parts = [df.groupBy(*((F.col(c) if c else none).alias(to) for c, to in zip(names, columns))).agg(F.count("*").alias("n"))
             .withColumn("kind", F.lit(kind)) for kind, df, names in inputs]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).select("kind", "n", *(_clean(c).alias(c) for c in columns))
    born = F.when(F.col("born").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.col("born").try_cast("date").isNotNull(), F.col("born"))
    values = {"rows": none, "drivername": F.concat("first", F.lit(" "), "last"), "dateOfBirth": born, "nationality": F.col("nationality")}
    votes = (rows.select(F.lower("driverref").alias("driverref"), "kind", "n", F.explode(F.array(
        *(F.struct(F.lit(f).alias("field"), v.alias("value")) for f, v in values.items()))).alias("v"))
        .filter("driverref IS NOT NULL").groupBy("driverref", "kind", "v.field", "v.value").agg(F.sum("n").alias("n")))

    def chosen(field: str) -> Column:
        order = F.struct("kind", -F.col("n"), "value")
        return F.min_by("value", F.when((F.col("field") == field) & F.col("value").isNotNull(), order)).alias(field)

    def counted(kind: int) -> Column:
        return F.sum(F.when((F.col("field") == "rows") & (F.col("kind") == kind), F.col("n")).otherwise(0))

    return (votes.groupBy("driverref").agg(*map(chosen, FIELDS), (counted(LISTED) > 0).alias("listed"),
                                           counted(ENTRY).alias("entries"), counted(STOP).alias("stops"))
            .withColumn("dateOfBirth", F.col("dateOfBirth").cast("date")))


# -- reference SQL (DuckDB) ------------------------------------------------------------

def _clean_sql(column: str) -> str:
    return f"nullif(trim(nfc_normalize({column}), ' '), '')"


def _rows_sql(kind: int, sql: str, key: str, first: str, last: str, born: str, nationality: str) -> str:
    return f"""
    SELECT {kind} AS kind, lower({_clean_sql(key)}) AS driverref, {_clean_sql(first)} || ' ' || {_clean_sql(last)} AS drivername,
           CASE WHEN regexp_full_match({_clean_sql(born)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST({_clean_sql(born)} AS DATE) END AS dateOfBirth,
           {_clean_sql(nationality)} AS nationality
    FROM ({sql})"""


def _chosen_sql(field: str) -> str:
    return f"""(SELECT {field} FROM r WHERE r.driverref = d.driverref AND {field} IS NOT NULL
                GROUP BY kind, {field} ORDER BY kind, count(*) DESC, {field} LIMIT 1) AS {field}"""


CONFORMED_DRIVERS_SQL = f"""
    WITH r AS MATERIALIZED (
      {_rows_sql(LISTED, ingest.INGEST_DRIVERS_SQL, "driverref", "firstname", "lastname", "dateOfBirth", "nationality")}
      UNION ALL
      {_rows_sql(ENTRY, ingest.INGEST_RESULTS_SQL, "driverref", "driverfirstname", "driverlastname", "driverdob", "drivernationality")}
      UNION ALL
      {_rows_sql(STOP, ingest.INGEST_PITSTOPS_SQL, "driverId", "NULL::VARCHAR", "NULL::VARCHAR", "NULL::VARCHAR", "NULL::VARCHAR")}),
    d AS (SELECT driverref, bool_or(kind = {LISTED}) AS listed, count(*) FILTER (kind = {ENTRY}) AS entries,
                 count(*) FILTER (kind = {STOP}) AS stops
          FROM r WHERE driverref IS NOT NULL GROUP BY driverref)
    SELECT driverref, {", ".join(map(_chosen_sql, FIELDS))}, listed, entries, stops
    FROM d"""
