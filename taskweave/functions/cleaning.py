"""Column expressions that turn raw export text into typed values.

Every helper returns a native Spark ``Column`` so the work stays inside
whole-stage code generation; nothing here runs Python per row. Casts never
raise: a value that does not fit its declared type becomes NULL (and
``cast_failures`` reports it).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values the export client writes for "missing"; compared exactly, untrimmed.
NULL_TOKENS = ("", "[]", "nan", "None")

# The one accepted time form: UTC wall time with milliseconds and a +0000 zone.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\+0000$"
# Whole numbers, optionally written with a zero fraction ("5", "-3", "5.0").
WHOLE_PATTERN = r"^[+-]?\d+(\.0+)?$"
TRUE_TEXT = ("True", "1", "1.0")
FALSE_TEXT = ("False", "0", "0.0")

MISSING_TS = dt.datetime(1900, 1, 1)
MISSING_DATE = dt.date(1900, 1, 1)


def null_token(c: Column) -> Column:
    """NULL for NULL and for the export's missing-value tokens, else the text."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def is_null_token(c: Column) -> Column:
    return c.isNull() | c.isin(*NULL_TOKENS)


def parse_time(c: Column) -> Column:
    """UTC export text -> timestamp_ntz (no shift); NULL when malformed."""
    return F.when(c.rlike(TIME_PATTERN), F.substring(c, 1, 23).try_cast(T.TimestampNTZType()))


def shift_hours(c: Column, hours: int) -> Column:
    return c + F.make_dt_interval(F.lit(0), F.lit(hours))


def parse_whole(c: Column, spark_type: T.DataType) -> Column:
    """Whole number text (a zero fraction allowed) -> integer type; NULL otherwise."""
    digits = F.regexp_replace(c, r"\.0+$", "")
    return F.when(c.rlike(WHOLE_PATTERN), digits.try_cast(spark_type))


def parse_double(c: Column) -> Column:
    """Decimal text -> double. Non-numeric words (including NaN/Infinity) fail."""
    return F.when(c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), c.try_cast(T.DoubleType()))


def parse_bool(c: Column) -> Column:
    return F.when(c.isin(*TRUE_TEXT), F.lit(True)).when(c.isin(*FALSE_TEXT), F.lit(False))


def typed_value(c: Column, type_name: str, offset_hours: int) -> Column:
    """Cast cleaned text to the declared type name (see ``schemas``)."""
    if type_name == "string":
        return c
    if type_name == "bigint":
        return parse_whole(c, T.LongType())
    if type_name == "int":
        return parse_whole(c, T.IntegerType())
    if type_name == "double":
        return parse_double(c)
    if type_name == "boolean":
        return parse_bool(c)
    if type_name == "ts":
        return parse_time(c)
    if type_name == "local_ts":
        return shift_hours(parse_time(c), offset_hours)
    raise ValueError(f"unknown type {type_name}")


def cast_fails(c: Column, type_name: str) -> Column:
    """True when a present (non-token) value does not parse as its type."""
    present = ~is_null_token(c)
    return present & typed_value(c, type_name, 0).isNull()


def default_for(data_type: T.DataType) -> Column:
    """Sentinel that stands for a missing value of this type after staging."""
    if isinstance(data_type, T.StringType):
        return F.lit("default")
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    if isinstance(data_type, T.TimestampNTZType):
        return F.lit(MISSING_TS).cast(T.TimestampNTZType())
    if isinstance(data_type, T.TimestampType):
        return F.lit(MISSING_TS).cast(T.TimestampType())
    if isinstance(data_type, T.DateType):
        return F.lit(MISSING_DATE)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                              T.DoubleType, T.DecimalType)):
        return F.lit(0).cast(data_type)
    return None


def fill_defaults(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Replace NULL with the type's sentinel in every column, in one projection."""
    cols = []
    for f in df.schema.fields:
        d = default_for(f.dataType)
        if d is None or f.name in exclude:
            cols.append(F.col(f.name))
        else:
            cols.append(F.coalesce(F.col(f.name), d).alias(f.name))
    return df.select(*cols)
