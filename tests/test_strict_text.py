"""Sources and tokens with awkward text, all made up for the tests."""

import os
from postlens.operators.aggregates import count_distinct_values, word_count
from postlens.operators.reports import stance_switchers
from postlens.sources.json_io import parse_json_column, read_posts_json
from postlens.sources.text_io import read_counts_text, write_counts_text


def test_only_whole_json_objects_are_posts(spark, tmp_folder):
    lines = ['{"id": 1}', '{"id": 2} trailing', "", '[{"id": 3}]', '{"id": 4},{"id": 5}', "{", '{"id": 6, "text": "a\\nb"}',
             '{"id": 7}] x', '{"id": 8}} x', '{"id": 9}], "w": [1']
    path = os.path.join(tmp_folder, "lines")
    table = spark.createDataFrame([(k, x) for k, x in enumerate([*lines, None])], "n int, line string")
    table.where("line is not null").coalesce(1).select("line").write.text(path)
    assert [r.id for r in read_posts_json(spark, path).collect()] == [1, None, None, None, None, None, 6, None, None, None]
    parsed = parse_json_column(table, "line").orderBy("n").collect()
    assert [r.post and r.post.id for r in parsed] == [1, None, None, None, None, None, 6, None, None, None, None]


def test_counts_of_tokens_with_line_break_characters_come_back(spark, tmp_folder):
    words = ["a\rb", "c\u0085", "d\u2028e", "(f,1)", ",", "\r"]
    counts = word_count(spark.createDataFrame([(" ".join(words),), ("a b \r",)], "value string"))
    assert {r.word for r in counts.collect()} == {*words, "a", "b"}
    path = os.path.join(tmp_folder, "counts")
    write_counts_text(counts, path)
    assert sorted(map(tuple, read_counts_text(spark, path).collect())) == sorted(map(tuple, counts.collect()))


def test_no_rows_have_no_distinct_values(spark):
    row = count_distinct_values(spark.createDataFrame([], "x int"), {"x": "x"}).first()
    assert (row.n_distinct, row.n_rows) == (0, 0)
