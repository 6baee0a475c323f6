"""Column functions: field splitting dialects, tokens, cleaning, strict parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyloom.functions import parse, text


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "empties, expected",
    [("keep", ["a", "", "b", "", ""]), ("drop_trailing", ["a", "", "b"]), ("drop_all", ["a", "b"])],
)
def test_split_dialects(spark, empties, expected):
    assert one(spark, text.split_fields("s", ",", empties), "a,,b,,") == expected


def test_drop_trailing_edges(spark):
    assert one(spark, text.split_fields("s", ",", "drop_trailing"), "") == [""]
    assert one(spark, text.split_fields("s", ",", "drop_trailing"), ",,,") == []
    assert one(spark, text.split_fields("s", ",", "drop_trailing"), "u1,GA,,") == ["u1", "GA"]


def test_separator_is_literal(spark):
    assert one(spark, text.split_fields("s", "|", "keep"), "a|b.c") == ["a", "b.c"]
    with pytest.raises(ValueError):
        text.split_fields("s", ",", "sometimes")


def test_whitespace_tokens(spark):
    tok = text.whitespace_tokens("s")
    assert one(spark, tok, "a  b\tc ") == ["a", "", "b", "c"]
    assert one(spark, tok, " lead") == ["", "lead"]
    assert one(spark, tok, "") == [""]
    assert one(spark, tok, "  \t ") == []
    assert one(spark, tok, "x\x0by\x0cz\rw") == ["x", "y", "z", "w"]


def test_space_tokens_and_cleaning(spark):
    assert one(spark, text.space_tokens("s"), "  a\tb  c ") == ["a\tb", "c"]
    assert one(spark, text.clean_tokens(text.space_tokens("s")), "été_1! ,, ok") == ["t_1", "", "ok"]


def test_parse_int(spark):
    df = spark.createDataFrame([(v,) for v in ["12", "-7", "+3", " 4", "4 ", "1.0", "2147483647", "2147483648", "", None, "٣"]], "s string")
    got = [r[0] for r in df.select(parse.parse_int("s")).collect()]
    assert got == [12, -7, 3, None, None, None, 2147483647, None, None, None, None]


def test_parse_finite_double(spark):
    vals = ["1", "-2.5", "+3e2", "1E-3", "1.", ".5", "1e999", "NaN", "Infinity", " 1", "abc", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse.parse_finite_double("s")).collect()]
    assert got == [1.0, -2.5, 300.0, 0.001, None, None, None, None, None, None, None, None]


def test_parse_epoch_millis(spark):
    vals = ["2019-04-29 12:36:00", "2019-02-30 00:00:00", "2019-4-9 1:2:3", "junk", "2024-03-09T07:05:01Z",
            "2024-02-29 23:59:59", "2023-01-01 24:00:00", "2023-01-01 00:00:60", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse.parse_epoch_millis("s")).collect()]
    assert got == [1556541360000, None, None, None, None, 1709251199000, None, None, None]


def test_epoch_millis_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert one(spark, parse.parse_epoch_millis("s"), "2019-04-29 12:36:00") == 1556541360000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_year_month_key_has_no_padding(spark):
    df = spark.createDataFrame([("2000", "3"), ("2000", "03"), ("2012", "12")], "y string, m string")
    assert [r[0] for r in df.select(parse.year_month_key("y", "m")).collect()] == ["20003", "200003", "201212"]
    assert [r[0] for r in df.select(parse.year_month_key(F.col("y"), F.col("m"), "-")).collect()] == ["2000-3", "2000-03", "2012-12"]
