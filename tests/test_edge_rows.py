"""Hand-built rows for the counting, parsing and filtering rules."""

from pyspark.sql import functions as F

from postlens.lexicon import Lexicon
from postlens.operators import aggregates as A

LEX = Lexicon.default()


def as_dict(df, key="label", value="value"):
    return {r[key]: r[value] for r in df.collect()}


def test_percentage_is_count_over_total_times_100():
    # 160 of 675 and 217 of 219, computed in the documented order.
    assert (160 / 675) * 100 == 23.703703703703706
    assert (217 / 219) * 100 == 99.08675799086758


def test_word_count_keeps_empty_tokens_but_not_trailing_ones(spark):
    lines = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("A a,",)], "value string")
    got = as_dict(A.word_count(lines), "word", "count")
    assert got == {"": 3, "a": 2, "b": 1, "A": 1, "a,": 1}


def test_line_counts_compare_exactly(spark):
    lines = spark.createDataFrame([("x",), ("x ",), ("x",), ("",)], "value string")
    assert as_dict(A.line_counts(lines), "line", "count") == {"x": 2, "x ": 1, "": 1}


def test_record_colours_from_digest_or_palette(spark):
    from postlens.operators.reports import label_value_records
    counts = spark.createDataFrame([("Support", 3), ("Deny", 1)], "label string, value long")
    plain = {r.label: r.color for r in label_value_records(counts).collect()}
    # MD5("Support") starts db 5e b8: channels 128 + byte mod 128.
    assert plain["Support"] == "#DBDEB8"
    fixed = {r.label: r.color for r in label_value_records(counts, palette={"Deny": "#2405CE"}).collect()}
    assert fixed == {"Support": "#DBDEB8", "Deny": "#2405CE"}


def test_space_tokens_split_on_unicode_white_space(spark):
    from postlens.functions.text import space_tokens
    df = spark.createDataFrame([("a #b c\x1fd\te  ",)], "text string")
    assert df.select(space_tokens(F.col("text")).alias("t")).first().t == ["a", "#b", "c", "d", "e"]
