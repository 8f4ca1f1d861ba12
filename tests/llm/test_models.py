"""Language models, toxicity, secrets and benchmark leaks on small texts, all made up for the tests."""

import random
import string
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import decontamination, language_id, secret_scan, toxicity
from postlens.llm.common import held_out

ENGLISH = "the quick dog and a lazy fox went over that hill with their friends when it was raining hard".split()
SPANISH = "el perro rápido y la zorra perezosa fueron por aquella colina con sus amigos cuando llovía mucho".split()


def prose(words, seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def documents(spark, texts):
    """Documents with a column whose name the operators use themselves."""
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_held_out_quarter_follows_the_checksum_of_the_id(spark):
    got = {r["id"]: r["h"] for r in spark.range(60).withColumn("h", held_out(F.col("id"))).collect()}
    assert got == {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in range(60)}


def test_languages_of_unseen_texts_and_of_texts_without_letters(spark):
    rows = [(prose(w, k), lang) for k in range(40) for w, lang in ((ENGLISH, "en"), (SPANISH, "es"))]
    models = language_id.fit(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    docs = documents(spark, [prose(ENGLISH, 99), prose(SPANISH, 98), None, "", "12 !? 34", "жщъ ыэю " * 20])
    got = [tuple(r)[1:] for r in language_id.identified(docs, models).orderBy("doc_id").collect()]
    assert [g[0] for g in got[:5]] == ["en", "es", "und", "und", "und"]
    assert [g[2] for g in got] == [True, True, False, False, False, False]
    assert all(0 <= g[1] <= 1 for g in got)
    assert language_id.recognised(docs, models).columns == docs.columns


@pytest.mark.parametrize("rare", [1, 2])
def test_a_language_with_few_texts_does_not_accept_text_unlike_any(spark, rare):
    german = "der schnelle hund und ein fauler fuchs gingen mit ihren freunden über jenen hügel als es stark regnete".split()
    rows = [(prose(w, k), lang) for k in range(60) for w, lang in ((ENGLISH, "en"), (SPANISH, "es"))]
    rows += [(prose(german, k), "de") for k in range(rare)]
    models = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert "de" in models.languages
    junk = ["жщъ ыэю " * 20, "xqzv kjwq zzxv qqkj " * 10]  # made up
    docs = documents(spark, [prose(ENGLISH, 99), prose(SPANISH, 98), prose(german, 97), *junk])
    got = language_id.identified(docs, models).orderBy("doc_id").collect()
    assert [r["accepted"] for r in got] == [True, True, True, False, False]


def test_rare_letters_are_letters_and_languages_may_be_many_and_nameless(spark):
    models = language_id.fit(spark.createDataFrame(
        [(prose(ENGLISH, k), f"l{k % 20}" if k % 3 else "") for k in range(60)], "text string, lang string"))
    assert "" in models.languages
    found = language_id.identified(documents(spark, ["\U00020020", "\U00020020 1", "12 !"]), models)
    assert [r["lang_pred"] == "und" for r in found.orderBy("doc_id").collect()] == [False, False, True]


def test_candidates_lie_outside_the_pattern_spans_however_many_there_are():
    """Made-up keys, checksums and assignments in a long text."""
    rng = random.Random(8)
    parts = ["password=abcdef123456789xyz", "0123456789abcdef" * 2, "ordinary", "A1b2C3d4E5f6G7h8i9", "api_key: x/9" + "q" * 30]
    text = " ".join(rng.choices(parts, k=2_000))
    taken = secret_scan.pattern_spans(text)
    want = [(m.start(), m.end()) for m in secret_scan.CANDIDATE.finditer(text)
            if not any(a < m.end() and m.start() < b for a, b, _ in taken)]
    assert secret_scan.candidates(text, taken) == want
    long = "\n".join(f"{k:064x}" for k in range(100_000))
    start = time.perf_counter()
    assert secret_scan.candidates(long, secret_scan.pattern_spans(long)) == []
    assert time.perf_counter() - start < 20


def test_character_probabilities_add_up_to_one():
    codes, _ = language_id.letter_codes([prose(ENGLISH, 1, 400)])
    packed, n = np.unique(language_id.grams(codes), return_counts=True)
    models = language_id.train({"en": (packed, n)})
    letters = np.unique(codes).astype(np.uint64)
    context = packed[:1] >> np.uint64(language_id.BITS) << np.uint64(language_id.BITS)
    total = np.exp(models.log_probabilities(context | letters)).sum()
    assert 0.9 < total <= 1.001  # what is missing belongs to unseen characters


def test_no_labelled_text_leaves_every_language_open(spark):
    models = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert [r["lang_pred"] for r in language_id.identified(documents(spark, ["abc"]), models).collect()] == ["und"]


def test_marginals_equal_those_of_all_paths():
    rng = np.random.default_rng(3)
    scores, links = rng.normal(size=4), rng.normal(size=(2, 2))
    weight = {}
    for path in np.ndindex(2, 2, 2, 2):
        total = sum(scores[k] for k in range(4) if path[k]) + sum(links[a, b] for a, b in zip(path, path[1:], strict=False))
        weight[path] = np.exp(total)
    want = [sum(w for p, w in weight.items() if p[k]) / sum(weight.values()) for k in range(4)]
    got, pairs = toxicity.marginals(scores, np.zeros(4, int), np.arange(4), links, True)
    assert got == pytest.approx(want)
    assert pairs.sum() == pytest.approx(3)


def test_insults_are_learned_from_document_labels(spark):
    texts = [prose(ENGLISH, k) for k in range(300)]
    labels = [k % 5 == 0 for k in range(300)]
    texts = [t.replace(" fox", " blockhead", 2) + " blockhead." if bad else t for t, bad in zip(texts, labels, strict=True)]
    table = spark.createDataFrame([(k, int(bad)) for k, bad in enumerate(labels)] + [(None, 1), (3, None)],
                                  "doc_id long, toxic int")
    model = toxicity.fit(documents(spark, texts), table)
    new = [prose(ENGLISH, 900), "You blockhead. " + prose(ENGLISH, 901), None, ""]
    got = toxicity.toxic_documents(documents(spark, new), model).orderBy("doc_id").collect()
    assert [r["predicted"] for r in got] == [0, 1, 0, 0]
    assert (got[1]["spans"][0]["start"], got[1]["spans"][0]["end"]) == (4, 13)


def test_secret_patterns_and_masks(spark):
    model = secret_scan.fit(documents(spark, [prose(ENGLISH, 1) + " 4111111111111111"] * 3))
    key = "AKIA" + "Z9" * 8
    texts = ["é password = 'hunter22x'", f"{key} and {'ab12' * 6}", "token: abc", None, "", "PassWord=Token=abcdef"]
    got = [[tuple(s) for s in r["spans"]] for r in
           secret_scan.secret_spans(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert got[0] == [("assign", 2, 23)]
    assert got[1] == [("access", 0, 20), ("hex", 25, 49)]
    assert got[2:5] == [[], [], []]
    assert got[5] == [("assign", 0, 21)]
    clean = secret_scan.masked(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r["text"] for r in clean[:4]] == ["é [secret]'", "[secret] and [secret]", "token: abc", None]
    assert clean[0]["score"] == "x"


def test_secrets_of_letters_alone_are_found_and_long_words_are_not(spark):
    """Made-up keys of letters in both cases, and words put together from syllables."""
    model = secret_scan.fit(documents(spark, [prose(ENGLISH, k) for k in range(40)]))
    rng = random.Random(5)
    keys = [f"use {''.join(rng.choices(string.ascii_letters, k=32))} here" for _ in range(40)]
    words = [f"use {''.join(rng.choices(['con', 'ter', 'na', 'li', 'sa', 'tion', 'men', 'pro'], k=6))} here" for _ in range(40)]
    texts = [r["text"] for r in secret_scan.masked(documents(spark, keys + words), model).orderBy("doc_id").collect()]
    assert sum("[secret]" in text for text in texts[:40]) >= 38
    assert sum("[secret]" in text for text in texts[40:]) <= 2


def test_secrets_at_the_end_of_a_path_are_found_and_ordinary_paths_are_not(spark):
    model = secret_scan.fit(documents(spark, [prose(ENGLISH, k) + f" {4111111111111111 + k}" for k in range(40)]))
    rng = random.Random(9)
    keys = ["".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=24)) for _ in range(40)]
    # Invented keys.
    secret = [f"see https://hooks.slack.com/services/T00000000/B00000000/{key} now" for key in keys]
    deep = [f"see https://files.example.com/{'archive/2024/reports/' * 5}{key} now" for key in keys]
    plain = [f"see https://www.example.com/news/2024/05/17/articles/the-long-title-of-a-story-{k}/index now" for k in range(40)]
    texts = [r["text"] for r in secret_scan.masked(documents(spark, secret + deep + plain), model).orderBy("doc_id").collect()]
    assert sum(key in text for key, text in zip(keys * 2, texts, strict=False)) <= 2
    assert sum("[secret]" in text for text in texts[80:]) <= 2
    assert model.recall >= secret_scan.RECALL


def test_closest_stretch_equals_the_table_of_distances():
    def slow(item, text):
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return min(row), row.index(min(row))

    rng = random.Random(5)
    for _ in range(200):
        item, text = ("".join(rng.choices("ab c", k=rng.randint(low, 70))) for low in (1, 0))
        assert decontamination.closest(item, text) == slow(item, text)


def test_leaks_are_found_with_edits_case_and_line_breaks(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(400)]
    items = [" ".join(rng.choices(words, k=35)) for _ in range(20)]
    noise = [" ".join(rng.choices(words, k=80)) for _ in range(20)]
    docs = []
    for k, (item, text) in enumerate(zip(items, noise, strict=True)):
        letters = list(item)
        for _ in range(k % 8):
            letters[rng.randrange(len(letters))] = rng.choice("xyz")
        docs.append(f"{text}\n{''.join(letters).upper().replace(' ', '  ')} {text}")
    benchmark = spark.createDataFrame([*enumerate(items), (None, None), (99, ""), (98, "a b")], "item_id long, text string")
    found = decontamination.benchmark_leaks(documents(spark, [*docs, *noise, None, ""]), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(k, k) for k in range(20)]
    exact = next(r for r in found if r["doc_id"] == 0)
    assert docs[0][exact["start"]:exact["end"]].lower().split() == items[0].split()
    kept = decontamination.without_leaks(documents(spark, [*docs, *noise, None]), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(20, 41))


def edited(text, places):
    """The text with other characters, more or fewer of them, at some places; made up for the tests."""
    letters = list(text)
    for n, k in enumerate(places):
        letters[k] = ("#", "", letters[k] + "#")[n % 3]
    return "".join(letters)


def test_leaks_are_found_with_nearly_the_most_edits_and_without_spaces(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(400)]
    spaced = [" ".join(rng.choices(words, k=rng.randint(8, 60))) for _ in range(60)]
    unspaced = ["".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(rng.randint(10, 80))) for _ in range(60)]
    items = spaced + unspaced
    noise = " ".join(rng.choices(words, k=40))
    docs = [f"{noise} {edited(x, rng.sample(range(len(x)), int(0.18 * len(x))))} {noise}" for x in items]
    benchmark = spark.createDataFrame([*enumerate(items), (900, "photosynthesis")], "item_id long, text string")
    found = decontamination.benchmark_leaks(documents(spark, [*docs, noise, "photosynthesis"]), benchmark).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    assert all(a == b for a, b in pairs)
    assert len(pairs) >= decontamination.RECALL * len(items)


def test_a_changed_letter_in_every_second_word_hides_no_leak(spark):
    item = prose(ENGLISH, 70, 40)
    text = " ".join("#" + w[1:] if k % 2 else w for k, w in enumerate(item.split()))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert decontamination.without_leaks(documents(spark, [text, prose(SPANISH, 3)]), benchmark).count() == 1
