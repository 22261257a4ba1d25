"""Hand-derived cases for the row functions of staging."""

import pytest
from pyspark.sql import functions as F

from postlake.functions.normalize import normalize_user, sanitize_counter
from postlake.functions.text import clean_text, collapse_whitespace, extract_hashtags, extract_mentions
from postlake.functions.text import WHITE_SPACE, resolve_hashtags, tokens, trim_white_space, unify_content
from postlake.functions.times import parse_event_time


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    ("  ¡¡Hola!!! 🔥 mundo...  ", "Hola! mundo."),
    ("a🔥b", "ab"),
    ("a⭐b", "a b"),
    ("qué?!?", "qué?"),
    ("uno\ndos", "uno\ndos"),
    ("uno\n\ndos", "uno dos"),
    ("**Edit:** ok", "Edit: ok"),
    ("https://a.co/x", "https: a.co x"),
    ("🔥🔥", None),
    (None, None),
    ("tab\there", "tab\there"),
    ("zero​width", "zero width"),
])
def test_clean_text(spark, text, expected):
    assert one(spark, clean_text, text) == expected


def test_clean_text_is_idempotent(spark, small):
    raw = spark.read.parquet(f"{small}/raw_posts.parquet")
    once = raw.select(clean_text(unify_content()).alias("c"))
    assert once.where(~F.col("c").eqNullSafe(clean_text(F.col("c")))).count() == 0


def test_extract_hashtags_and_mentions(spark):
    assert one(spark, extract_hashtags, "#Bogotá #BOGOTÁ #7") == ["7", "bogotá"]
    assert one(spark, extract_hashtags, None) == []
    assert one(spark, extract_mentions, "@Ana_1 a@b.co") == ["ana_1", "b"]


def test_resolve_hashtags_prefers_supplied_array(spark):
    df = spark.createDataFrame([([" #ETL", "#etl"], "#x"), ([], "#x"), (None, "#x")], "tags array<string>, t string")
    got = [r["r"] for r in df.select(resolve_hashtags("tags", "t").alias("r")).collect()]
    assert got == [["#etl", "#etl"], [], ["x"]]


def test_unify_content(spark):
    df = spark.createDataFrame([(None, None, "Hola", None), (None, None, None, None), ("cap", "tx", "t", "b")],
                               "caption string, texto string, titulo string, body string")
    assert [r["c"] for r in df.select(unify_content().alias("c")).collect()] == ["Hola ", " ", "cap"]


@pytest.mark.parametrize("handle, expected", [
    ("u/Ana", "ana"), ("@Ana", "ana"), ("U/Ana", "u/ana"), (" @Ana", "@ana"), (None, ""), ("  Bob ", "bob")])
def test_normalize_user(spark, handle, expected):
    assert one(spark, normalize_user, handle) == expected


def test_sanitize_counter(spark):
    df = spark.createDataFrame([("0",), ("-1",), ("x",), ("12",)], "v string")
    assert [r["r"] for r in df.select(sanitize_counter("v").alias("r")).collect()] == [0, None, None, 12]


@pytest.mark.parametrize("text, expected", [
    ("2024-01-02T23:04:05-05:00", "2024-01-03 04:04:05"),
    ("2024-01-02 23:04:05", "2024-01-02 23:04:05"),
    ("2024-01-02T23:04:05Z", "2024-01-02 23:04:05"),
    ("2024-01-02T23:04:05.123456", "2024-01-02 23:04:05.123456"),
    ("junk", None), ("not a date", None), ("31/12/2024 10:00", None), ("1704067200", None), ("", None),
    ("2024-13-02T10:00:00", None), ("2024-01-02T10:00:00\n", None), (None, None),
])
def test_parse_event_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(
        F.date_format(parse_event_time("v"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("r")).first()["r"]
    if expected is None:
        assert got is None
    else:
        assert got.rstrip("0").rstrip(".") == expected.rstrip("0").rstrip(".")


def test_trimming_takes_white_space_alone_and_does_not_scan_the_text(spark):
    points = spark.range(1, 0x10000).where("id not between 55296 and 57343").select(
        F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE").alias("c"))
    padded = points.select("c", F.concat("c", "c", F.lit("a"), "c", F.lit("b"), "c").alias("v"))
    is_space = F.col("c").rlike(rf"\A[{WHITE_SPACE}]\z")
    trimmed = padded.select("c", trim_white_space("v").alias("r"), "v")
    expected = F.when(is_space, F.concat(F.lit("a"), "c", F.lit("b"))).otherwise(F.col("v"))
    assert trimmed.where(F.col("r") != expected).count() == 0 and trimmed.where(is_space).count() > 20
    # A pattern for the end of a text is tried at each of its characters.
    assert "regexp" not in trimmed.select("r")._jdf.queryExecution().optimizedPlan().toString()
    assert one(spark, tokens, " a\u2003b\n") == ["a", "b"] and one(spark, tokens, " ") == [] and one(spark, tokens, None) is None


def test_collapse_whitespace_keeps_other_spaces(spark):
    assert one(spark, collapse_whitespace, "  a \t\r\n b c  ") == "a b c"
    assert one(spark, collapse_whitespace, "   ") == ""
    assert one(spark, collapse_whitespace, None) is None
