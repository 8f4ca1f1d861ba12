"""Repeated passages against a comparison of all windows."""

import random
import re

import pytest

from postlens.llm.repeated_passages import without_repeated_passages


def plain_cut(docs, window):
    """(doc_id, words, removed, kept text) of each (doc_id, text), by looking up every window."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    first = {}
    for (doc, _), part in zip(docs, words, strict=True):
        for k in range(len(part) - window + 1 if doc is not None else 0):
            key = tuple(part[k:k + window])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for (doc, _), part in zip(docs, words, strict=True):
        gone = set()
        for k in range(len(part) - window + 1 if doc is not None else 0):
            if first[tuple(part[k:k + window])] < doc:
                gone |= set(range(k, k + window))
        kept = [w for k, w in enumerate(part) if k not in gone]
        out.append((doc, len(part), len(gone), " ".join(kept)))
    return sorted(out, key=str)


def made_up_documents(seed, window):
    """Made-up texts that share passages of about a window's length, whole copies and repeated lines."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(200)] + ["é", "\U00020020", "\xa0"]
    passages = [rng.choices(vocabulary, k=rng.randint(window - 2, 3 * window)) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = [rng.choices(vocabulary, k=rng.randint(0, 2 * window)) for _ in range(rng.randint(0, 4))]
        for part in rng.sample(passages, rng.randint(0, 3)):
            cut = rng.randint(0, 5)
            parts.insert(rng.randint(0, len(parts)), part[cut:] if rng.random() < 0.5 else part)
        gap = rng.choice((" ", "\n", " \t", "\x0b"))
        texts.append(gap + gap.join(w for part in parts for w in part) + gap * rng.randint(0, 1))
    line = " ".join(rng.choices(vocabulary, k=7))
    texts += [texts[0], texts[3], "\n".join([line] * 40), "\n".join([line] * 90), None, "", " \n", "a", " ".join("a" * 300)]
    docs = [(k, t) for k, t in enumerate(texts)]
    rng.shuffle(docs)
    return docs + docs[:3] + [(docs[5][0], texts[3]), (None, texts[3]), (None, None)]


@pytest.mark.parametrize("window", [50, 7, 1])
def test_words_of_windows_seen_earlier_are_removed(spark, window):
    docs = made_up_documents(window, window)
    table = spark.createDataFrame([(k, t, 0) for k, t in docs], "doc_id long, text string, n int").repartition(6)
    got = sorted((tuple(r) for r in without_repeated_passages(table, window).collect()), key=str)
    assert got == plain_cut(docs, window)


def test_no_documents_and_a_very_long_one(spark):
    schema = "doc_id long, text string"
    assert without_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    long = " ".join(f"n{k}" for k in range(300_000))
    table = spark.createDataFrame([(2, "x " + long), (1, long), (3, long[:-1])], schema)
    assert [(r["doc_id"], r["n_words"], r["n_removed"]) for r in without_repeated_passages(table).orderBy("doc_id").collect()] == [
        (1, 300_000, 0), (2, 300_001, 300_000), (3, 300_000, 299_999)]
