"""Document-collection operators and round trips through the file sources and sinks."""

import os

from postlens.operators import aggregates as A
from postlens.plans.jobs import  import_json_arrays, word_count_job
from postlens.sources.collections import read_collection, write_collection
from postlens.sources.json_io import parse_json_column, read_json_arrays, to_json_rows
from postlens.sources.text_io import read_counts_text, write_counts_text


def test_each_result_file_fills_its_own_collection(spark, tmp_folder):
    # Made-up result files.
    for name, text in {"tags": '[{"tag": "A", "n": 2}, {"tag": "B", "n": 1}]', "langs": '[{"lang": "en"}]'}.items():
        with open(os.path.join(tmp_folder, f"{name}.json"), "w") as fh:
            fh.write(text)
    loaded = import_json_arrays(spark, {n: os.path.join(tmp_folder, f"{n}.json") for n in ("tags", "langs")},
                                os.path.join(tmp_folder, "store"))
    assert sorted((r.tag, r.n) for r in loaded["tags"].collect()) == [("A", 2), ("B", 1)]
    assert [r.asDict() for r in loaded["langs"].collect()] == [{"lang": "en"}]


def test_counts_text_round_trip_keeps_commas(spark, tmp_folder):
    counts = spark.createDataFrame([("a,b", 2), ("(x)", 1), ("", 3)], "word string, count bigint")
    out = os.path.join(tmp_folder, "counts")
    write_counts_text(counts, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == sorted(["(,3)", "((x),1)", "(a,b,2)"])
    back = {r.word: r["count"] for r in read_counts_text(spark, out).collect()}
    assert back == {"a,b": 2, "(x)": 1, "": 3}


def test_word_count_job_replaces_only_its_folder(spark, tmp_folder):
    sibling = os.path.join(tmp_folder, "keep.txt")
    with open(sibling, "w") as fh:
        fh.write("stays")
    lines = spark.createDataFrame([("a b",), ("b",)], "value string")
    out = os.path.join(tmp_folder, "wc")
    word_count_job(spark, lines, out)
    got = {r.word: r["count"] for r in word_count_job(spark, lines, out).collect()}
    assert got == {"a": 1, "b": 2}
    assert open(sibling).read() == "stays"


def test_collection_append_and_overwrite(spark, tmp_folder):
    rows = spark.createDataFrame([("t1", "Support"), ("t2", "Deny")], "term string, label string")
    for mode in ("append", "append", "overwrite", "append"):
        write_collection(rows, tmp_folder, "terms", mode=mode)
    back = read_collection(spark, tmp_folder, "terms", schema="term string, label string")
    assert sorted(tuple(r) for r in back.collect()) == [("t1", "Support")] * 2 + [("t2", "Deny")] * 2


def test_parse_json_column_nulls_bad_strings(spark):
    texts = spark.createDataFrame([(1, '{"id": 9007199254740993, "user": {"id": 4}}'), (2, "not json"), (3, None)],
                                  "n long, json string")
    parsed = {r.n: r.post for r in parse_json_column(texts, "json").collect()}
    assert parsed[1].id == 9007199254740993 and parsed[1].user.id == 4
    assert parsed[2] is None and parsed[3] is None


def test_json_rows_escape_and_omit_nulls(spark):
    df = spark.createDataFrame([('A"\\b', 2), (None, 1)], "hashtag string, count bigint")
    got = sorted(r.json for r in to_json_rows(df).collect())
    assert got == ['{"count":1}', '{"hashtag":"A\\"\\\\b","count":2}']


def test_json_array_files_become_one_row_per_element(spark, tmp_folder):
    with open(os.path.join(tmp_folder, "q.json"), "w") as fh:
        fh.write('[{"label": "a", "value": 1},\n {"label": "b", "value": 2}]')
    rows = read_json_arrays(spark, tmp_folder).orderBy("label").collect()
    assert [(r.label, r.value) for r in rows] == [("a", 1), ("b", 2)]


def test_export_json_rows_saves_text_and_lines_read_back(spark, tmp_folder):
    from postlens.sources.json_io import export_json_rows
    from postlens.sources.text_io import read_text_lines
    df = spark.createDataFrame([("A", 2)], "hashtag string, count bigint")
    out = os.path.join(tmp_folder, "json")
    rows = export_json_rows(df, out).collect()
    assert [r.json for r in rows] == ['{"hashtag":"A","count":2}']
    assert [r.value for r in read_text_lines(spark, out).collect()] == ['{"hashtag":"A","count":2}']


def test_command_line_runs_a_named_query(spark, data_root, tmp_folder, capsys):
    from postlens.__main__ import available_queries, main
    assert "stance_post_counts" in available_queries()
    out = os.path.join(tmp_folder, "stance")
    assert main(["stance_post_counts", os.path.join(data_root, "sf0.001"), out]) == 0
    assert {r.label for r in spark.read.parquet(out).collect()} == {"Support", "Deny", "Neutral"}
    main(["--list"])
    assert "hashtag_counts:" in capsys.readouterr().out


def test_lookup_csv_skips_header_and_keeps_short_lines(spark, tmp_folder):
    from postlens.sources.csv_io import clean_lookup, read_lookup_csv
    path = os.path.join(tmp_folder, "provinces.csv")
    with open(path, "w") as fh:
        # Made-up gazetteer file with its header line and a short line.
        fh.write("#Province,Ab\nNorth Marrow,NM\nSable Point\nOrn,ON\n")
    rows = read_lookup_csv(spark, path).collect()
    assert [(r.name, r.abbr) for r in rows] == [("North Marrow", "NM"), ("Sable Point", None), ("Orn", "ON")]
    assert [r.abbr for r in clean_lookup(read_lookup_csv(spark, path)).collect()] == ["NM", "ON"]


def test_a_collections_schema_grows_and_is_read_without_its_documents(spark, tmp_folder):
    write_collection(spark.sql("select 1 as n, named_struct('a', 'x') as s, array(1) as l"), tmp_folder, "docs")
    write_collection(spark.sql("select 0.5D as n, named_struct('b', 2L) as s, 'late' as t"), tmp_folder, "docs")
    docs = read_collection(spark, tmp_folder, "docs")
    assert docs.schema.simpleString() == "struct<n:double,s:struct<a:string,b:bigint>,l:array<int>,t:string>"
    assert sorted((r.n, r.s.a, r.s.b, r.l, r.t) for r in docs.collect()) == [(0.5, None, 2, None, "late"), (1.0, "x", None, [1], None)]
    write_collection(spark.sql("select 'only' as t"), tmp_folder, "docs", mode="overwrite")
    assert [tuple(r) for r in read_collection(spark, tmp_folder, "docs").collect()] == [("only",)]
    # A folder that something else wrote has its fields found by a scan.
    spark.sql("select 3 as z").write.json(f"{tmp_folder}/foreign")
    assert read_collection(spark, tmp_folder, "foreign").columns == ["z"]
