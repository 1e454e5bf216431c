import datetime as dt

from pyspark.sql import functions as F

from taskweave.functions.cleaning import cast_fails, null_token, parse_bool, parse_time, parse_whole
from taskweave.functions.keys import surrogate_key
from pyspark.sql.types import LongType


def test_null_tokens_are_exact(spark):
    rows = [("",), ("[]",), ("nan",), ("None",), (" None",), ("NaN",), (None,), ("x",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(null_token(F.col("v"))).collect()]
    assert got == [None, None, None, None, " None", "NaN", None, "x"]


def test_parse_time_and_whole_numbers(spark):
    rows = [("2024-03-01T10:00:00.000+0000", "3.0", "True"),
            ("2024-03-01 10:00", "3.5", "0.0"),
            ("-1", "12", "yes")]
    df = spark.createDataFrame(rows, "t string, n string, b string")
    got = df.select(parse_time(F.col("t")).alias("t"), parse_whole(F.col("n"), LongType()).alias("n"),
                    parse_bool(F.col("b")).alias("b")).collect()
    assert got[0]["t"] == dt.datetime(2024, 3, 1, 10, 0) and got[0]["n"] == 3 and got[0]["b"] is True
    assert got[1]["t"] is None and got[1]["n"] is None and got[1]["b"] is False
    assert got[2]["t"] is None and got[2]["n"] == 12 and got[2]["b"] is None


def test_cast_fails_ignores_tokens(spark):
    df = spark.createDataFrame([("nan",), ("abc",), ("1.0",), (None,)], "v string")
    got = [r[0] for r in df.select(cast_fails(F.col("v"), "bigint")).collect()]
    assert got == [False, True, False, False]


def test_surrogate_key_is_null_safe_and_deterministic(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "v string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("v"))).collect()]
    assert keys[0] == keys[1] and keys[2] is not None and keys[2] != keys[0]
