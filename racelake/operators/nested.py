"""Operators over nested JSON values: flatten objects, drop empty values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace an object column by its fields, appended on the right.

    A field whose name clashes with an existing column is rejected rather
    than silently shadowing it.
    """
    fields = df.schema[column].dataType.fieldNames()
    others = [c for c in df.columns if c != column]
    clash = set(fields) & set(others)
    if clash:
        raise ValueError(f"flattening {column} would duplicate columns {sorted(clash)}")
    return df.select(*others, *[F.col(column).getField(f).alias(f) for f in fields])


def flatten_struct_fill(df: DataFrame, column: str, fill) -> DataFrame:
    """As :func:`flatten_struct`, filling missing values of the new columns only.

    A missing object or a missing field inside it takes ``fill``; columns that
    were already flat keep their NULLs.  Only fields of a type the fill value
    can take are filled.
    """
    if fill is None:
        return flatten_struct(df, column)
    st = df.schema[column].dataType
    others = [c for c in df.columns if c != column]
    out = []
    for f in st.fields:
        c = F.col(column).getField(f.name)
        if isinstance(f.dataType, T.StringType) and isinstance(fill, str):
            c = F.coalesce(c, F.lit(fill))
        elif isinstance(f.dataType, T.NumericType) and isinstance(fill, (int, float)):
            c = F.coalesce(c, F.lit(fill).cast(f.dataType))
        out.append(c.alias(f.name))
    return df.select(*others, *out)


def _all_null(c: Column, dtype: T.DataType) -> Column:
    """True when a value holds no non-NULL leaf."""
    if isinstance(dtype, T.StructType):
        parts = [_all_null(c.getField(f.name), f.dataType) for f in dtype.fields]
        out = c.isNull()
        acc = parts[0]
        for p in parts[1:]:
            acc = acc & p
        return out | acc
    if isinstance(dtype, T.ArrayType):
        return c.isNull() | (F.size(c) == 0)
    return c.isNull()


def prune_empty(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Blank top-level text becomes NULL, objects without values become NULL,
    and rows left with nothing in ``columns`` are dropped.

    The text "0" is a value and is kept.  Nested text is left as it is.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for name in df.columns:
        c = F.col(name)
        if name in columns:
            dt = schema[name]
            if isinstance(dt, T.StringType):
                c = F.nullif(c, F.lit(""))
            elif isinstance(dt, (T.StructType, T.ArrayType)):
                c = F.when(~_all_null(c, dt), c)
        exprs.append(c.alias(name))
    return df.select(*exprs).dropna(how="all", subset=list(columns))
