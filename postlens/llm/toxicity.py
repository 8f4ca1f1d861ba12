"""Toxic spans and document scores by a linear-chain conditional random field.

Labels mark whole documents. Words, or beginnings of words, that occur in
toxic documents far more than chance allows label the tokens there, and a
two-state chain over each sentence learns from them. Forward-backward
marginals give each token its probability; together they give the document's
score, and runs of likely tokens are the offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import RollingHash, code_points, mixed, runs, small_batches, text_blocks

SAMPLE_DOCUMENTS = 3_000  # labelled documents that the model learns from, at most
CHAIN = 64  # tokens in a chain; a longer sentence goes on in the next one
PREFIXES = (4, 5, 6)  # besides the whole word, these many first letters are features
ROUNDS = 80
QUIET_SENTENCES = 4  # sentences without a toxic token for each one with any, in training
SPAN_PROBABILITY = 0.5
TOXIC_SCORE = 0.3

_TABLES: list[np.ndarray] = []


def _character_tables() -> list[np.ndarray]:
    """For each code point: whether it is part of a word, and its lower case."""
    if not _TABLES:
        characters = [chr(c) for c in range(0x110000)]
        _TABLES.append(np.array([c.isalnum() for c in characters]))
        _TABLES.append(np.array([ord(low) if len(low := c.lower()) == 1 else ord(c) for c in characters], np.uint32))
    return _TABLES


@dataclass
class Tokens:
    """Words of several texts: text number, character offsets in the text, features and place in the chains."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    place: np.ndarray


def tokens(texts: list[str]) -> Tokens:
    """Runs of letters and digits; a sentence ends at a full stop, ``!``, ``?`` or line break."""
    word, lower = _character_tables()
    codes = code_points("\n".join(texts) + "\n")
    starts, ends = runs(word[codes])
    hashed = RollingHash(lower[codes])
    features = [hashed.of(starts, ends)]
    for k, n in enumerate(PREFIXES, 1):
        features.append(mixed(hashed.of(starts, np.minimum(starts + n, ends)) + np.uint64(k)))
    text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    text = np.searchsorted(text_starts, starts, side="right") - 1
    sentence = np.cumsum(np.isin(codes, (10, 33, 46, 63)))[starts]
    if not len(starts):
        none = np.zeros(0, int)
        return Tokens(none, none, none, np.zeros((0, len(features)), np.uint64), none, none)
    first = np.flatnonzero(np.diff(sentence, prepend=-1))
    inside = np.arange(len(starts)) - np.repeat(first, np.diff(first, append=len(starts)))
    place = inside % CHAIN
    return Tokens(text, starts - text_starts[text], ends - text_starts[text], np.stack(features, axis=1),
                  np.cumsum(place == 0) - 1, place)


def marginals(scores: np.ndarray, chain: np.ndarray, place: np.ndarray, links: np.ndarray,
              count_pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each token's probability of being toxic, and the expected number of each pair of states in a row.

    ``scores`` are the tokens' log-odds, ``links`` the 2 by 2 transition
    scores; chains are padded to one length and worked through side by side.
    With two states, the odds of the second say all that a message holds.
    """
    n, steps = int(chain[-1]) + 1, int(place.max()) + 1
    there = np.zeros((steps, n), bool)
    there[place, chain] = True
    weight = np.ones((steps, n))
    weight[place, chain] = np.exp(np.clip(scores, -30, 30))
    (m00, m01), (m10, m11) = np.exp(links)
    forward, backward = weight.copy(), np.ones((steps, n))
    for t in range(1, steps):
        forward[t] *= (m01 + forward[t - 1] * m11) / (m00 + forward[t - 1] * m10)
    for t in range(steps - 2, -1, -1):
        onward = weight[t + 1] * backward[t + 1]
        backward[t] = np.where(there[t + 1], (m10 + m11 * onward) / (m00 + m01 * onward), 1.0)
    pairs = None
    if count_pairs:
        before, onward = forward[:-1][there[1:]], (weight[1:] * backward[1:])[there[1:]]
        each = np.stack((np.full(len(before), m00), m01 * onward, m10 * before, m11 * before * onward))
        pairs = (each / each.sum(axis=0)).sum(axis=1).reshape(2, 2)
    odds = (forward * backward)[place, chain]
    return odds / (1 + odds), pairs


@dataclass
class ToxicityModel:
    keys: np.ndarray  # features in order
    weights: np.ndarray
    bias: float
    links: np.ndarray
    document: np.ndarray  # factors of the logarithms of evidence and length, and a constant

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys & np.uint64((1 << 20) - 1)] = True

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The tokens' log-odds before their neighbours count."""
        out = np.full(len(features), self.bias)
        row, column = np.nonzero(self.maybe[features & np.uint64((1 << 20) - 1)])
        wanted = features[row, column]
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        known = self.keys[place] == wanted if len(self.keys) else np.zeros(0, bool)
        np.add.at(out, row[known], self.weights[place[known]])
        return out

    def evidence(self, texts: list[str]) -> tuple[np.ndarray, Tokens, np.ndarray]:
        """What decides each text's score, the texts' tokens, and their marginals.

        A text's evidence is its expected number of toxic tokens, weighed
        against its length.
        """
        found = tokens(texts)
        toxic = np.zeros(0)
        if len(found.text):
            toxic, _ = marginals(self.scores(found.features), found.chain, found.place, self.links)
        expected = np.bincount(found.text, toxic, len(texts))
        length = np.bincount(found.text, minlength=len(texts))
        return np.stack((np.log(expected + 0.01), np.log(length + 1), np.ones(len(texts))), axis=1), found, toxic

    def document_scores(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.document, -30, 30)))


def families(found: Tokens, n: int) -> np.ndarray:
    """A number for each of ``n`` texts that near copies mostly share: their smallest three-word hash."""
    word = found.features[:, 0]
    lowest = np.arange(n, dtype=np.uint64)
    if len(word) > 2:
        three = mixed(word[:-2] + np.uint64(3) * word[1:-1] + np.uint64(5) * word[2:])
        inside = found.text[:-2] == found.text[2:]
        lowest[np.unique(found.text[:-2][inside])] = np.iinfo(np.uint64).max
        np.minimum.at(lowest, found.text[:-2][inside], three[inside])
    return np.unique(lowest, return_inverse=True)[1]


def marker_features(found: Tokens, toxic: np.ndarray) -> np.ndarray:
    """Features that mark toxic texts: almost only there, and too often for chance among all features.

    Near copies count once, or the rare words of one copied text would do.
    """
    family = families(found, len(toxic))
    label = np.zeros(family.max() + 1)
    np.maximum.at(label, family, toxic)
    owner = np.repeat(family[found.text], found.features.shape[1])
    features = found.features.ravel()
    once = np.unique(features * np.uint64(3) + mixed(owner.astype(np.uint64)), return_index=True)[1]
    keys, group = np.unique(features[once], return_inverse=True)
    bad = np.bincount(group, label[owner[once]], len(keys))
    every = np.bincount(group, minlength=len(keys))
    base = label.mean()
    share = np.clip(bad / every, 1e-9, 1 - 1e-9)
    gain = bad * np.log(share / base) + (every - bad) * np.log((1 - share) / (1 - base))
    return keys[(share > 0.8) & (gain > np.log(len(keys)) + 2)]


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit the chain and the document scores to whole texts and their labels (0 or 1)."""
    toxic = np.asarray(toxic, float)
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -12.0, np.zeros((2, 2)), np.array([0.0, 0.0, -4.0]))
    found = tokens(texts)
    if not len(found.text) or not 0 < toxic.mean() < 1:
        return nothing
    markers = marker_features(found, toxic)
    if not len(markers):
        return nothing
    marked = np.isin(found.features, markers).any(axis=1) & (toxic[found.text] > 0)
    loud = np.zeros(found.chain[-1] + 1, bool)
    loud[found.chain[marked]] = True
    order = mixed(np.arange(len(loud), dtype=np.uint64))
    quiet = np.flatnonzero(~loud)
    loud[quiet[np.argsort(order[quiet])[:QUIET_SENTENCES * int(loud.sum())]]] = True
    used = loud[found.chain]
    place, state = found.place[used], marked[used].astype(int)
    chain = np.cumsum(place == 0) - 1
    keys, feature = np.unique(found.features[used], return_inverse=True)
    feature = feature.reshape(-1, found.features.shape[1])

    after = place[1:] > 0
    observed = np.bincount(state[:-1][after] * 2 + state[1:][after], minlength=4).reshape(2, 2)
    parameters = [np.zeros(len(keys)), np.array([-2.0]), np.zeros((2, 2))]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    for step in range(1, ROUNDS + 1):
        weights, bias, links = parameters
        probability, pairs = marginals(weights[feature].sum(axis=1) + bias[0], chain, place, links, True)
        miss = state - probability
        slopes = [np.bincount(feature.ravel(), np.repeat(miss, feature.shape[1]), len(keys)) - 0.1 * weights,
                  np.array([miss.sum()]), observed - pairs - 0.1 * links]
        for p, slope, m, v in zip(parameters, slopes, means, squares, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            p += 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    weights, bias, links = parameters
    kept = np.abs(weights) > 0.01
    model = ToxicityModel(keys[kept], weights[kept], float(bias[0]), links, np.zeros(3))
    evidence = np.concatenate([model.evidence(block)[0] for _, block in text_blocks(texts)])
    for _ in range(25):  # Newton steps of a logistic regression
        p = model.document_scores(evidence)
        bend = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(3)
        model.document = model.document + np.linalg.solve(bend, evidence.T @ (toxic - p) - 0.1 * model.document)
    return model


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents, drawn by a hash of their ids.

    ``labels`` has ``doc_id, toxic``; rows with nulls don't count, and a
    document with several labels is toxic if one says so.
    """
    drawn = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id").groupBy(
        "doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).toArrow().sort_by("doc_id")
    return train(rows["text"].to_pylist(), rows["toxic"].to_numpy())


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        for first, block in text_blocks(batch["text"].to_pylist()):
            evidence, found, toxic = model.evidence(block)
            spans: list[list[dict[str, int]]] = [[] for _ in block]
            for begin, end in zip(*runs(toxic >= SPAN_PROBABILITY), strict=True):
                for k in range(begin, end):
                    mine = spans[found.text[k]]
                    if k > begin and found.text[k] == found.text[k - 1]:
                        mine[-1]["end"] = int(found.ends[k])
                    else:
                        mine.append({"start": int(found.starts[k]), "end": int(found.ends[k])})
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, len(block)), pa.array(model.document_scores(evidence)),
                 pa.array(spans, pa.list_(span))], ["doc_id", "score", "spans"])


def toxic_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted, spans`` of every row; only ``text`` decides.

    ``spans`` are the character offsets of offending passages, the end
    exclusive. A null or empty text has no evidence and gets the lowest score.
    """
    small_batches(documents.sparkSession)
    scored = documents.select("doc_id", "text").mapInArrow(
        partial(_score, model=model), "doc_id long, score double, spans array<struct<start: long, end: long>>")
    return scored.select("doc_id", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "spans")
