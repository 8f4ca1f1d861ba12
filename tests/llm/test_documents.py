"""Duplicates, vectors, packing, shards, token counts and page text against plain versions."""

import bisect
import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from postlens.llm import near_duplicates, packing, page_text, sharding, token_counts, vector_links
from postlens.llm.common import byte_pair_encoder, ranked, tokenizer_folder

WORDS = [f"w{k}" for k in range(500)]


def copies(seed=1, groups=12):
    """Made-up texts with exact copies, near copies of one text, and unrelated ones."""
    rng = random.Random(seed)
    texts = []
    for group in range(groups):
        base = rng.choices(WORDS, k=rng.randint(1, 120))
        for _ in range(rng.randint(1, 12)):
            words = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 15)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
        texts += [" ".join(base).upper()] * (group % 3)
    return [*texts, None, "", " \n\t", "one", "ONE", "one two three"]


def components(n, links, ids):
    parent = list(range(n))

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return [ids[top(k)] for k in range(n)]


def shingles(text, n):
    words = tuple((text or "").lower().split())
    return {words[k:k + n] for k in range(len(words) - n + 1)} if len(words) >= n else {words} - {()}


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, words):
    texts = copies(words)
    sets = [shingles(t, words) for t in texts]
    links = [(a, b) for b in range(len(sets)) for a in range(b)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(len(texts), links, range(len(texts)))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, group_key string")
    got = near_duplicates.near_duplicate_groups(docs, words, 80).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == want
    assert [r["n_shingles"] for r in got] == [len(s) for s in sets]


def test_one_document_of_each_group_stays_with_its_columns(spark):
    same = " ".join(WORDS[:40])
    rows = [(1, same, "a"), (2, same, "b"), (1, same, "a"), (3, "else", None), (3, "other words here", "c"),
            (None, "no id", "d"), (4, None, "e"), (5, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_key string")
    left = near_duplicates.deduplicated(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [rows[0], *rows[3:]]))


def test_empty_table_has_no_duplicates(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert near_duplicates.deduplicated(docs).count() == 0


def test_vector_links_equal_all_cosines(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 24))
    near = base[rng.integers(0, 60, 240)] + rng.normal(size=(240, 24)) * 0.33
    vectors = np.concatenate((base, near, base[:10], base[:5] * 3)).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [1.0, 2.0]]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)] + [(900 + k, v, 1) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")
    got = vector_links.vector_links(table).orderBy("vec_id").collect()
    links = close.sum(axis=1) - 1
    found = np.array([r["n_links"] for r in got[:len(vectors)]])
    assert (found <= links).all()
    assert found.sum() >= 0.97 * links.sum()
    assert [tuple(r)[1:] for r in got[len(vectors):]] == [(0, 900 + k) for k in range(len(odd))]


def test_pieces_have_the_tokenizers_ids_and_fill_sequences(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(0, 900))) for _ in range(80)] + [None, "", "é\n\n x  y ", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>\nc"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    rows = packing.packed(packing.token_pieces(docs)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_folder(None), "byte_bpe_50k.json"))
    sequences = {}
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == [sum(p["length"] for p in pieces[:n]) for n in range(len(pieces))]
        assert sum(r["length"] for r in pieces) == len(ids) and all(r["length"] == 2048 for r in pieces[1:])
        for r in pieces:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes()
            assert r["ids_crc32"] == zlib.crc32(part)
            sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    room = []
    for length in sorted((r["length"] for r in rows), reverse=True):
        fits = [k for k, left in enumerate(room) if left >= length]
        if fits:
            room[min(fits, key=lambda k: room[k])] -= length
        else:
            room.append(2048 - length)
    assert len(sequences) <= len(room)


def test_patterns_use_every_piece_and_prefer_exact_fills():
    patterns = packing.sequence_patterns({7: 2, 3: 4, 5: 1, 2: 1, 10: 3}, limit=10)
    used = {}
    for lengths, times in patterns:
        assert sum(lengths) <= 10
        for x in lengths:
            used[x] = used.get(x, 0) + times
    assert used == {7: 2, 3: 4, 5: 1, 2: 1, 10: 3}
    assert sum(times for _, times in patterns) == 7  # 3 full, 2 of 7 and 3, 5 with 3 and 2, and a 3


@pytest.mark.parametrize("typical", [90, 400, 900])
def test_exact_fills_need_no_more_sequences_than_best_fit(typical):
    rng = random.Random(typical)
    lengths = [max(1, min(2048, int(rng.lognormvariate(math.log(typical), 0.6)))) for _ in range(1500)]
    room = []
    for length in sorted(lengths, reverse=True):
        k = bisect.bisect_left(room, length)
        bisect.insort(room, (room.pop(k) if k < len(room) else 2048) - length)
    assert sum(times for _, times in packing.sequence_patterns(Counter(lengths))) <= len(room)


def test_shards_hold_equal_bytes_and_moving_slots_is_rare(spark):
    rows = [(k, "x" * (k * 37 % 900)) for k in range(3000)] + [(None, None), (5, "again"), (5, "again")]
    records = sharding.with_slots(spark.createDataFrame(rows, "doc_id long, text string"))
    weights = sharding.slot_bytes(records)
    placed = sharding.rebalanced(weights, 8)
    slot_map = spark.createDataFrame(list(placed.items()), "virtual_slot int, shard int")
    got = sharding.sharded(records, slot_map).toPandas()
    assert len(got) == len(rows)
    size = got.groupby("shard")["size"].sum()
    assert size.max() - size.min() < 0.01 * size.mean()
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    wider = sharding.rebalanced(weights, 9, placed)
    moved = sum(weights.get(s, 0) for s in placed if wider[s] != placed[s])
    assert moved < 0.2 * sum(weights.values())


def test_ranks_are_gapless_in_a_group_that_holds_nearly_all_rows(spark):
    rows = spark.range(5000).selectExpr("id", "if(id < 4900, 0, id % 3) as g")
    got = ranked(rows, "g", ["id"], into="n").toPandas()
    assert all(sorted(part["n"]) == list(range(len(part))) for _, part in got.groupby("g"))


def test_counts_after_edits_equal_those_of_the_whole_text():
    encode = byte_pair_encoder(tokenizer_folder(None))
    rng = random.Random(6)
    for round_ in range(60):
        text = "".join(rng.choices(["word", " ", "  ", "\n", "'s", "é", "12", ",", " the", " of", "<|endoftext|>"], k=rng.randint(0, 2000)))
        tree = token_counts.SegmentTree(text, lambda s: len(encode(s)))
        for _ in range(12):
            start = rng.randint(0, len(text) + 5)
            end = start + rng.choice([0, 1, 5, 300])
            new = rng.choice(["", " ", "x", "\n ", " new words", "long " * 1200 if round_ % 20 == 0 else "'"])
            tree.edit(start, end, new)
            low = min(start, len(text))
            text = text[:low] + new + text[max(low, min(end, len(text))):]
            assert "".join(tree.leaves) == text
            assert tree.total == len(encode(text))


def test_an_edit_in_text_without_spaces_encodes_its_surroundings_alone():
    """Made-up Chinese text, with marks and quoted Latin letters."""
    encode = byte_pair_encoder(tokenizer_folder(None))
    rng = random.Random(4)
    marks = ["，", "。", "“", "”", "！", "'s", "<|endoftext|>", "x", "7", "|", "é's", "\u3000"]
    text = "".join(rng.choice(marks) if rng.random() < 0.1 else chr(rng.randint(0x4E00, 0x9000)) for _ in range(20_000))
    tree = token_counts.SegmentTree(text, lambda s: len(encode(s)))
    assert tree.total == len(encode(text))
    for _ in range(40):
        start, new = rng.randint(0, len(text)), rng.choice([*marks, "", "字，"])
        end, before = min(len(text), start + rng.randint(0, 3)), tree.encoded
        tree.edit(start, end, new)
        text = text[:start] + new + text[end:]
        assert tree.total == len(encode(text))
        assert tree.encoded - before < 2_000


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="page">
<header><h2>Site name.</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies, as all do. Accept them, please.</div>
<main><div class="post"><h1>A title &amp; more</h1><p>First   paragraph, with <b>bold</b> words<br>and a
break.</p><div class="ad">Buy this now, it is cheap, good, and new.</div><ul><li>One point<li>Another point</ul>
<p>Short.</div><section class="comments"><p>I disagree, strongly, with all of this.</p></section></main>
<aside><p>Other news, of less weight, stands here.</p></aside><form>Name <input></form><footer>&copy; Site</footer>"""


def test_article_text_without_what_surrounds_it():
    assert page_text.main_text(PAGE).split("\n\n") == [
        "A title & more", "First paragraph, with bold words and a break.", "One point", "Another point", "Short."]


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar"><div>{}</div></body>', '<body class="sidebar"><div>{}</div></body>',
    '<article class="post comments-open comments">{}</article>', '<main id="search">{}</main>',
    '<div class="sidebar-wrapper"><div>{}</div><div class="sidebar">Other news, of less weight.</div></div>',
    '<form id="page"><div>{}</div></form>'])
def test_names_of_the_page_and_of_sections_keep_their_text(page):
    inner = ('<h1 id="comments">Finding words</h1><p>A first paragraph, as others are.</p><h2 id="related-work">Related '
             'work</h2><section id="search-algorithms"><p>Trees, tables and lists are searched.</p></section>'
             '<div class="related-posts"><p>Read this, too.</p></div>')
    assert page_text.main_text(page.format(inner)).split("\n\n") == [
        "Finding words", "A first paragraph, as others are.", "Related work", "Trees, tables and lists are searched."]


@pytest.mark.parametrize("part", ["section", "div", "blockquote", "ul"])
def test_a_long_part_does_not_replace_the_article_around_it(part):
    inner = "p" if part != "ul" else "li"
    long = f"<{inner}>" + "Many words, one after the other, fill this part. " * 30 + f"</{inner}>"
    page = (f'<body><nav>Menu</nav><div><div><h1><a href="/a">Title</a></h1><p>Intro.</p><{part}>{long * 3}</{part}>'
            '<p>End.</p></div></div></body>')
    texts = page_text.main_text(page).split("\n\n")
    assert [texts[0], texts[1], len(texts), texts[-1]] == ["Title", "Intro.", 6, "End."]


def test_linked_title_inside_an_article_stays():
    page = '<h2><a href="/">Site</a></h2><article><h1><a href="/a">Title</a></h1><p>Some text, and more.</p></article>'
    assert page_text.main_text(page) == "Title\n\nSome text, and more."


@pytest.mark.parametrize("page", ["<article>{}</article>", '<body><div class="menu"><a href="/">Home</a></div><div>{}</div></body>'])
def test_everything_inside_the_article_stays(page):
    """Made-up article with a list of links, a linked quotation and short cells beside long paragraphs."""
    long = "Many words, one after the other, fill this part. " * 40
    inner = (f'<h1>Title</h1><p>{long}</p><ul><li><a href="/1">First source</a></li><li><a href="/2">Second source</a></li></ul>'
             f'<blockquote><a href="/q">A linked quotation</a></blockquote><table><tr><td>7</td><td>12</td></tr></table>'
             f'<p>{long}</p><ul><li><a href="/3">Last source</a></li></ul><div class="share"><a href="/s">Share this</a></div>')
    assert page_text.main_text(page.format(inner)).split("\n\n") == [
        "Title", long.strip(), "First source", "Second source", "A linked quotation", "7", "12", long.strip(), "Last source"]


@pytest.mark.parametrize("part", ["<a ", "<div>", "</p>", "<a '", "<!-- ", "<b x=\"1> ", "<p>a", "<div><p>x</p>", "<li><a href=/>b</a>"])
def test_long_broken_pages_take_no_longer_per_character(part):
    text = "<div>" * 2_000 + "<article><p>Some text, and more.</p></article>" + part * (1_000_000 // len(part))
    start = time.perf_counter()
    assert "Some text, and more." in page_text.main_text(text)
    assert time.perf_counter() - start < 20


def test_pages_without_an_article_give_empty_text(spark):
    pages = spark.createDataFrame([(1, "u", None, 1), (2, None, "", 2), (3, "v", "<nav>Menu</nav>", 3)],
                                  "page_id long, url string, html string, n_chars int")
    assert [tuple(r)[2:] for r in page_text.page_texts(pages).orderBy("page_id").collect()] == [("", 0)] * 3
