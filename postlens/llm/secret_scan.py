"""Secrets in text: fixed patterns, and a character network for what they miss.

The patterns find assignments, access keys and long hexadecimal strings. Every
other run of 12 or more such characters is a candidate, long words and paths
included. A small convolutional network judges it together with the characters
around it, window by window; the highest probability counts. Findings of the
patterns and made-up ones of further forms train it; its threshold is the
highest that still recalls nearly all held-back findings.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import small_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_LENGTH = 12  # of a candidate for the network
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{{{LEAST_LENGTH},}}+")
KINDS = ("assign", "access", "hex", "model")

BEFORE, WINDOW = 24, 72  # characters ahead of a candidate, and in all
STRIDE = 24  # from one window of a candidate to the next, so that one of them holds any 48 characters
WINDOWS_AT_ONCE = 20_000
SYMBOLS = 97  # printable ASCII, anything else, and nothing
FILTERS, WIDTH = 24, 5
SAMPLE_DOCUMENTS = 4_000  # documents whose candidates train the network, in expectation
LEARNED_WINDOWS = 8  # of one candidate, for training alone
MADE_UP = 1_500
VISIBLE = 16  # a window is an example of a secret if it shows so many of its characters
RECALL = 0.995
SEED = 7


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, in order; an assigned value has 6 characters or more."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Long runs outside the pattern spans, which are in order."""
    found, k, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= m.start():
            found.append((m.start(), m.end()))
    return found


def windows(texts: list[str], spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Symbol numbers of each candidate (text number, start, end) and its surroundings."""
    out = np.full((len(spans), WINDOW), SYMBOLS - 1)
    for row, (k, start, _) in enumerate(spans):
        first = max(0, start - BEFORE)
        near = np.frombuffer(texts[k][first:start - BEFORE + WINDOW].encode("utf-32-le", "surrogatepass"), np.uint32)
        at = first - (start - BEFORE)
        out[row, at:at + len(near)] = np.where((near >= 32) & (near < 127), near - 32, SYMBOLS - 2)
    return out


def sliding(spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, tuple[int, int, int]]]:
    """(number of the span, place of a window) for windows that together show the whole of every span."""
    for row, (k, start, end) in enumerate(spans):
        for at in range(start, max(start, end - WINDOW + BEFORE) + STRIDE, STRIDE):
            yield row, (k, at, end)


@dataclass
class SecretModel:
    """One convolution over the characters, its highest values, and two dense layers' worth of weights."""

    filters: np.ndarray  # width, symbols, filters
    shift: np.ndarray
    dense: np.ndarray
    bias: np.ndarray
    threshold: float = 1.1
    slope: float = 1.0
    recall: float = 0.0  # of held-back findings
    precision: float = 0.0  # among held-back findings and ordinary candidates

    def highest(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response in a window, and where it is."""
        length = symbols.shape[1] - WIDTH + 1
        response = sum(self.filters[k][symbols[:, k:k + length]] for k in range(WIDTH)) + self.shift
        place = response.argmax(axis=1)
        return np.maximum(np.take_along_axis(response, place[:, None], axis=1)[:, 0], 0), place

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        if not len(symbols):
            return np.zeros(0)
        logits = np.concatenate([self.highest(symbols[k:k + 2048])[0] @ self.dense + self.bias
                                 for k in range(0, len(symbols), 2048)])
        return 1 / (1 + np.exp(-np.clip(self.slope * logits, -30, 30)))


def highest_probabilities(texts: list[str], spans: list[tuple[int, int, int]], model: SecretModel) -> np.ndarray:
    """The highest probability in any window of each span."""
    out, places = np.zeros(len(spans)), sliding(spans)
    while some := list(islice(places, WINDOWS_AT_ONCE)):
        np.maximum.at(out, [row for row, _ in some], model.probabilities(windows(texts, [place for _, place in some])))
    return out


def made_up_name(rng: np.random.Generator) -> str:
    """An invented path, file name, long word, time or number such as ordinary text holds."""
    def word() -> str:
        return "".join(rng.choice(list("bcdfglmnprstv")) + rng.choice(list("aeiou")) for _ in range(rng.integers(1, 5)))

    def number(most: int) -> str:
        return str(rng.integers(0, 10 ** rng.integers(1, most)))

    kind = rng.integers(6)
    if kind == 0:
        return "".join(rng.choice(list("0123456789"), rng.integers(LEAST_LENGTH, 24)))
    if kind == 1:
        return f"{rng.integers(1990, 2040)}-{rng.integers(10, 13)}-{rng.integers(10, 29)}T{rng.integers(10, 24)}.{rng.integers(10, 60)}.{number(4)}"
    if kind == 5:
        long = "".join(word().capitalize() if rng.random() < 0.3 else word() for _ in range(6))
        return (long.upper() if rng.random() < 0.3 else long)[:rng.integers(LEAST_LENGTH, 25)]
    parts = [word() if rng.random() < 0.7 else number(9) if rng.random() < 0.7 else word().upper()
             for _ in range(rng.integers(3, 16))]
    between = "/" if kind < 4 else "-"
    return "".join(part + (between if rng.random() < 0.8 else rng.choice(list("._-="))) for part in parts) + (
        number(6) if rng.random() < 0.7 else word())


def made_up_secret(rng: np.random.Generator) -> str:
    alphabets = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", "0123456789ABCDEF",
                 string.ascii_uppercase + "234567", string.ascii_lowercase + string.digits, string.ascii_letters)
    heads = ("", "", "ghp_", "sk_live_", "xoxb-", "eyJ", "AIza", "pk-")
    letters = alphabets[rng.integers(len(alphabets))]
    return heads[rng.integers(len(heads))] + "".join(rng.choice(list(letters), rng.integers(VISIBLE, 49)))


def made_up(near: np.ndarray, n: int, secret: bool, rng: np.random.Generator) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Windows of invented candidates in the surroundings of ordinary ones, and which of them are examples.

    Half the secrets stand at the end of a path or of another name.
    """
    found, shown = [], []
    for _ in range(n):
        if len(near) and rng.random() < 0.5:
            around = near[rng.integers(len(near))]
            before, after = ("".join("é" if c == SYMBOLS - 2 else chr(c + 32) for c in part if c < SYMBOLS - 1)
                             for part in (around[:BEFORE], around[BEFORE + LEAST_LENGTH:]))
        else:  # a small table has few surroundings to learn from
            letters = "".join(rng.choice(list(string.ascii_lowercase + "     .,éE"), WINDOW))
            before = letters[:rng.integers(BEFORE + 1)] + rng.choice(["", " ", " https:", ": ", ' "', "("])
            after = letters[BEFORE:]
        name = made_up_name(rng) + rng.choice(list("/=")) if secret and rng.random() < 0.5 else ""
        value = made_up_secret(rng) if secret else made_up_name(rng)
        start, end = len(before) + len(name), len(before) + len(name) + len(value)
        places = [place for _, place in sliding([(0, len(before), end)])]
        found.append(windows([f"{before}{name}{value} {after}"], places))
        shown.append(np.array([not secret or min(end, at + WINDOW - BEFORE) - max(start, at - BEFORE) >= VISIBLE
                               for _, at, _ in places]))
    return found, shown


def train(findings: list[np.ndarray], ordinary: list[np.ndarray], rounds: int = 500) -> SecretModel:
    """Fit the network to the windows of secrets and of ordinary candidates, one array for each."""
    rng = np.random.default_rng(SEED)
    near = np.concatenate([w[:1] for w in ordinary]) if ordinary else np.zeros((0, WINDOW), int)
    secrets, shown = made_up(near, MADE_UP, True, rng)
    names, _ = made_up(near, MADE_UP, False, rng)
    groups = [*findings, *secrets, *ordinary, *names]
    truth = np.arange(len(groups)) < len(findings) + len(secrets)
    usable = np.concatenate([np.ones(sum(map(len, findings)), bool), *shown, np.ones(sum(map(len, ordinary + names)), bool)])
    x, owner = np.concatenate(groups), np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    y = truth[owner].astype(float)
    held_back = rng.random(len(groups)) < 0.2
    held, learned = (np.flatnonzero(usable & (held_back[owner] == part)) for part in (True, False))
    model = SecretModel(rng.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)), np.zeros(FILTERS),
                        rng.normal(0, 0.3, FILTERS), np.zeros(1))
    parameters = [model.filters, model.shift, model.dense, model.bias]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    for step in range(1, rounds + 1):
        pick = rng.choice(learned, min(256, len(learned)))
        top, place = model.highest(x[pick])
        miss = y[pick] - 1 / (1 + np.exp(-np.clip(top @ model.dense + model.bias, -30, 30)))
        back = miss[:, None] * model.dense * (top > 0) / len(pick)
        filters = np.zeros_like(model.filters)
        for k in range(WIDTH):
            np.add.at(filters[k], (np.take_along_axis(x[pick], place + k, axis=1), np.arange(FILTERS)), back)
        slopes = [filters, back.sum(axis=0), top.T @ miss / len(pick), np.array([miss.mean()])]
        for p, slope, m, v in zip(parameters, slopes, means, squares, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            p += 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def loss(slope: float) -> float:
        model.slope = slope
        p = model.probabilities(x[held])
        return -np.log(np.where(y[held] > 0, p, 1 - p) + 1e-9).mean()

    model.slope = min((0.25, 0.5, 1.0, 2.0), key=loss)
    highest = np.zeros(len(groups))
    np.maximum.at(highest, owner, model.probabilities(x))
    sure, other = np.sort(highest[held_back & truth]), highest[held_back & ~truth]
    if len(sure):
        model.threshold = float(sure[int((1 - RECALL) * len(sure))])
        right, wrong = (sure >= model.threshold).sum(), (other >= model.threshold).sum()
        model.recall, model.precision = right / len(sure), right / (right + wrong)
    return model


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch["text"].to_pylist()]
        spans, labels = [], []
        for k, text in enumerate(texts):
            base = pattern_spans(text)
            for start, end, kind in base:
                # The network judges the value, so an assignment is centred on it.
                value = ASSIGN.match(text, start).start(2) if kind == "assign" else start
                spans.append((k, value, end))
                labels.append(1)
            for start, end in candidates(text, base):
                spans.append((k, start, end))
                labels.append(0)
        near = [windows(texts, [place for _, place in islice(sliding([span]), LEARNED_WINDOWS)]).astype(np.uint8)
                for span in spans]
        yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in near], pa.binary()), pa.array(labels, pa.int32())],
                                         ["window", "label"])


def fit(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> SecretModel:
    """Train on the candidates of about ``sample`` documents, drawn by a hash of the text."""
    small_batches(documents.sparkSession)
    rows = documents.select("text").where("text is not null")
    share = min(1.0, sample / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    found = drawn.mapInArrow(_labelled, "window binary, label int").distinct().orderBy("window").toArrow()
    near = [np.frombuffer(w, np.uint8).reshape(-1, WINDOW).astype(int) for w in found["window"].to_pylist()]
    label = found["label"].to_pylist()
    return train(*([w for w, x in zip(near, label, strict=True) if x == wanted] for wanted in (1, 0)))


def all_spans(texts: list[str], model: SecretModel) -> list[list[tuple[int, int, str]]]:
    """Each text's pattern spans and the network's, in order."""
    out = [pattern_spans(text) for text in texts]
    open_ = [(k, *span) for k, text in enumerate(texts) for span in candidates(text, out[k])]
    for (k, start, end), p in zip(open_, highest_probabilities(texts, open_, model), strict=True):
        if p >= model.threshold:
            out[k].append((start, end, "model"))
    return [sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))) for spans in out]


def _scan(batches: Iterator[pa.RecordBatch], model: SecretModel) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        found = all_spans([t or "" for t in batch["text"].to_pylist()], model)
        spans = [[{"kind": k, "start": a, "end": b} for a, b, k in row] for row in found]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])


def secret_spans(documents: DataFrame, model: SecretModel) -> DataFrame:
    """``doc_id, spans`` of every row; a null text has none.

    A span has its kind (``assign``, ``access``, ``hex`` or ``model``) and its
    character offsets, the end exclusive.
    """
    small_batches(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(
        partial(_scan, model=model), "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def _mask(batches: Iterator[pa.RecordBatch], model: SecretModel, mask: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        for row, spans in enumerate(all_spans([t or "" for t in texts], model)):
            if spans:
                parts, at = [], 0
                for start, end, _ in spans:
                    if end > at:
                        parts += [texts[row][at:start], mask] if start >= at else []
                        at = end
                texts[row] = "".join([*parts, texts[row][at:]])
        columns = [pa.array(texts, pa.string()) if name == "text" else column
                   for name, column in zip(batch.schema.names, batch.columns, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def masked(documents: DataFrame, model: SecretModel, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; all else stays."""
    small_batches(documents.sparkSession)
    return documents.mapInArrow(partial(_mask, model=model, mask=mask), documents.schema)
