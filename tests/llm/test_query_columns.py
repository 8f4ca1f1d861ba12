"""Columns of the queries over a folder of tables, against plain versions of what they state."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from postlens.llm import queries
from postlens.sources.tables import Tables
from tests.llm.test_repeated_passages import plain_cut
from tests.llm.test_trie_and_clusters import plain_clusters


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def documents(spark, base):
    return {r["doc_id"]: r["text"] or "" for r in Tables(spark, base).documents.select("doc_id", "text").collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_base_secrets_of_every_document(spark, base, documents):
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rows = queries.document_secrets(spark, base).collect()
    assert {r["doc_id"] for r in rows} == set(documents)
    for r in rows:
        text = documents[r["doc_id"]]
        found = [[("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6],
                 [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [len(spans) for spans in found]
        listed = [":".join(map(str, s)) for s in sorted(sum(found, []), key=lambda s: s[1])]
        assert r["base_sha256"] == sha256(",".join(listed))
        assert set(listed) <= set(r["spans"].split(",") if r["spans"] else [])


def test_shards_of_every_document(spark, base, documents):
    rows = queries.sharded_documents(spark, base).toPandas()
    assert set(rows["doc_id"]) == set(documents) and set(rows["law"]) == {"bytes"} and rows["grown_shard"].isna().all()
    for r in rows.itertuples():
        data = documents[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_what_is_left_of_every_document(spark, base, documents):
    got = {tuple(r) for r in queries.documents_without_repeats(spark, base).collect()}
    assert got == {(doc, n, gone, sha256(kept)) for doc, n, gone, kept in plain_cut(list(documents.items()), 50)}


def test_clusters_of_every_whole_vector(spark, base):
    rows = [(r["vec_id"], r["embedding"]) for r in Tables(spark, base).embeddings.select("vec_id", "embedding").collect()]
    rows = [(k, v) for k, v in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()]
    ids, points = [k for k, _ in rows], np.floor(np.array([v for _, v in rows]) * 256).astype(np.int64)
    cluster, distance, _ = plain_clusters(ids, points, 40, 5)
    got = sorted((r["vec_id"], r["cluster"], r["distance"]) for r in queries.clustered_vectors(spark, base).collect())
    assert got == sorted(zip(ids, cluster.tolist(), distance.tolist(), strict=True))
