"""Language identification with character models, one per language.

Each language has an interpolated Kneser-Ney model of four characters. The
n-grams of all languages are stored together: one sorted array of packed
n-grams per order, with a column of log-probabilities per language, so one
look-up scores a character in every language. A text gets the language with
the lowest cross-entropy per character, unless that is far above what texts of
the language reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import code_points, held_out, small_batches, text_blocks

ORDER = 4
BITS = 16  # a packed character; rarer ones beyond 65,535 share codes
# Characters of training text per language, in expectation; a language with fewer gives all.
SAMPLE_CHARS = 2_000_000
# Share of the sampled documents, kept out of the counts, that calibrates the confidence and the rejection.
CALIBRATION = 0.2
# A text is rejected when its cross-entropy lies so many standard deviations above its language's, and
# at least half-way from there to that of letters drawn at random.
REJECT_DEVIATIONS = 8.0
SPACE = 32


def _lowered() -> np.ndarray:
    """For each code point: its lower-case letter packed to ``BITS`` bits, or a space."""
    table = np.full(0x110000, SPACE, np.uint16)
    for c in range(0x110000):
        if chr(c).isalpha():
            low = chr(c).lower()
            packed = ord(low if len(low) == 1 else chr(c)) % (1 << BITS)
            table[c] = packed if packed != SPACE else SPACE + 1  # no letter turns into a space
    return table


_LETTERS: list[np.ndarray] = []


def letter_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed characters of the texts in turn, and where each text ends.

    Runs of anything but letters become one space; a text starts and ends
    with one. A text without letters has no characters.
    """
    if not _LETTERS:
        _LETTERS.append(_lowered())
    codes = _LETTERS[0][code_points("\n".join(texts) + "\n")]
    blank = codes == SPACE
    kept = ~blank | ~np.concatenate(([True], blank[:-1]))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return codes[kept], np.cumsum(kept)[ends - 1]


def grams(codes: np.ndarray) -> np.ndarray:
    """Each character with the three before it, packed; the text's start counts as spaces."""
    padded = np.concatenate((np.full(ORDER - 1, SPACE, np.uint64), codes.astype(np.uint64)))
    out = np.zeros(len(codes), np.uint64)
    for k in range(ORDER):
        out = (out << np.uint64(BITS)) | padded[k:k + len(codes)]
    return out


def _tail(packed: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` characters of packed n-grams."""
    return packed & np.uint64((1 << (BITS * order)) - 1)


@dataclass
class LanguageModels:
    """Sorted n-grams with their log-probabilities, and contexts with their back-off weights, by order."""

    languages: list[str]
    keys: list[np.ndarray]
    logp: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    floor: float
    mean: np.ndarray | None = None
    deviation: np.ndarray | None = None
    sharpness: float = 20.0

    def log_probabilities(self, packed: np.ndarray) -> np.ndarray:
        """Natural log-probability of each n-gram's last character, one column per language."""
        out = np.zeros((len(packed), len(self.languages)), np.float32)
        open_rows = np.arange(len(packed))
        for order in range(ORDER, 0, -1):
            if not len(open_rows):
                return out
            wanted = _tail(packed[open_rows], order)
            place = np.minimum(np.searchsorted(self.keys[order], wanted), len(self.keys[order]) - 1)
            found = self.keys[order][place] == wanted
            out[open_rows[found]] += self.logp[order][place[found]]
            open_rows, wanted = open_rows[~found], wanted[~found] >> np.uint64(BITS)
            place = np.minimum(np.searchsorted(self.contexts[order], wanted), len(self.contexts[order]) - 1)
            known = self.contexts[order][place] == wanted
            out[open_rows[known]] += self.backoff[order][place[known]]
        out[open_rows] += self.floor
        return out

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character by text and language (zeros without letters), and the characters counted."""
        codes, ends = letter_codes(texts)
        starts = np.concatenate(([0], ends[:-1]))
        sums = np.zeros((len(codes) + 1, len(self.languages)))
        np.cumsum(self.log_probabilities(grams(codes)), axis=0, out=sums[1:])
        counts = ends - starts
        return (sums[starts] - sums[ends]) / np.maximum(counts, 1)[:, None], counts

    def confidence(self, entropies: np.ndarray) -> np.ndarray:
        """Calibrated share of each language, from the differences in cross-entropy."""
        shares = np.exp(-self.sharpness * (entropies - entropies.min(axis=1, keepdims=True)))
        return shares / shares.sum(axis=1, keepdims=True)


def train(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Interpolated Kneser-Ney models from each language's packed n-grams and their counts."""
    languages = sorted(counts)
    union = {ORDER: np.unique(np.concatenate([counts[x][0] for x in languages]))}
    for order in range(ORDER - 1, 0, -1):
        union[order] = np.unique(_tail(union[order + 1], order))
    vocabulary = len(union[1]) + 1
    keys, logp, contexts, backoff = ([np.zeros(0)] * (ORDER + 1) for _ in range(4))
    lower = np.full((1, len(languages)), 1.0 / vocabulary)
    for order in range(1, ORDER + 1):
        keys[order], above = union[order], union[order] >> np.uint64(BITS)
        contexts[order] = np.unique(above)
        below = np.zeros(len(above), int) if order == 1 else np.searchsorted(union[order - 1], _tail(union[order], order - 1))
        seen = np.zeros((len(above), len(languages)))
        for k, language in enumerate(languages):
            grams_, n = counts[language]
            if order < ORDER:  # how many different characters come before it
                grams_, n = np.unique(np.unique(_tail(grams_, order + 1)) & np.uint64((1 << (BITS * order)) - 1),
                                      return_counts=True)
            seen[np.searchsorted(union[order], grams_), k] = n
        once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        group = np.searchsorted(contexts[order], above)
        total, kinds = np.zeros((2, len(contexts[order]), len(languages)))
        np.add.at(total, group, seen)
        np.add.at(kinds, group, seen > 0)
        rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        probability = np.maximum(seen - discount, 0) / np.maximum(total[group], 1) + rest[group] * lower[below]
        logp[order], backoff[order] = np.log(probability).astype(np.float32), np.log(rest).astype(np.float32)
        lower = probability
    return LanguageModels(languages, keys, logp, contexts, backoff, float(np.log(1.0 / vocabulary)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch["lang"].to_pylist(), object)
        texts = np.array(batch["text"].to_pylist(), object)
        for language in sorted(set(languages)):
            for _, block in text_blocks(texts[languages == language].tolist()):
                codes, ends = letter_codes(block)
                packed, n = np.unique(grams(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(packed), pa.string()), pa.array(packed.view(np.int64)), pa.array(n)],
                    ["lang", "gram", "n"])


def _measure(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, block in text_blocks(batch["text"].to_pylist()):
            entropies, counts = models.cross_entropies(block)
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].slice(first, len(block)), pa.array(entropies.tolist(), pa.list_(pa.float64())),
                 pa.array(counts.astype(np.int64))], ["lang", "entropies", "n"])


def fit(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageModels:
    """Models of every language in ``text, lang``, from about ``sample_chars`` characters of each.

    Whole texts are drawn by a hash of the text. Part of them sets how sure a
    difference in cross-entropy makes a decision, and from which cross-entropy
    on a text is rejected. Rows with a null text or language don't count;
    without any others, every text is ``und`` and none with letters is rejected.
    """
    small_batches(labelled.sparkSession)
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect()}
    share = F.create_map(*[F.lit(x) for lang, n in (sizes or {"": 0}).items() for x in (lang, min(1.0, sample_chars / max(n, 1)))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / F.lit(1e6)
    sample = rows.withColumn("draw", draw / share[F.col("lang")]).where("draw < 1").persist()
    counts = sample.where(f"draw >= {CALIBRATION}").select("text", "lang").mapInArrow(
        _count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    by_language = {}
    names, packed, n = (counts[c] for c in ("lang", "gram", "n"))
    names = np.array(names.to_pylist(), object)
    packed, n = packed.to_numpy().view(np.uint64), n.to_numpy()
    for language in sorted(set(names)):
        at = np.flatnonzero(names == language)
        at = at[np.argsort(packed[at])]
        by_language[language] = packed[at], n[at]
    models = train(by_language or {"und": (grams(np.array([SPACE], np.uint16)), np.ones(1, int))})
    measured = sample.where(f"draw < {CALIBRATION}").select("text", "lang").mapInArrow(
        partial(_measure, models=models), "lang string, entropies array<double>, n long").where("n > 0").toArrow()
    calibrate(models, measured["lang"].to_pylist(), np.array(measured["entropies"].to_pylist()).reshape(
        -1, len(models.languages)))
    sample.unpersist()
    return models


def calibrate(models: LanguageModels, languages: list[str], entropies: np.ndarray) -> None:
    """Set the confidence's sharpness and each language's usual cross-entropy from labelled texts."""
    column = {language: k for k, language in enumerate(models.languages)}
    known = np.array([k for k, x in enumerate(languages) if x in column], int)
    truth = np.array([column[languages[k]] for k in known], int)
    own = entropies[known, truth] if len(known) else np.zeros(0)
    models.mean, models.deviation = np.full(len(column), np.inf), np.ones(len(column))
    if len(own) > 1:  # for languages with too few texts of their own
        models.mean[:], models.deviation[:] = own.mean(), max(float(own.std()), 0.05)
    for k in range(len(column)):
        mine = own[truth == k]
        if len(mine) > 1:
            models.mean[k], models.deviation[k] = mine.mean(), max(float(mine.std()), 0.05)
    if len(known):
        def loss(sharpness: float) -> float:
            models.sharpness = sharpness
            return -np.log(models.confidence(entropies[known])[np.arange(len(known)), truth] + 1e-12).mean()
        models.sharpness = min((5.0, 10.0, 20.0, 40.0), key=loss)


def decisions(texts: list[str | None], models: LanguageModels) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Each text's language, confidence, and whether it is accepted."""
    found, scores, accepted = [], [np.zeros(0)], [np.zeros(0, bool)]
    names = np.array([*models.languages, "und"], object)
    for _, block in text_blocks(texts):
        entropies, counts = models.cross_entropies(block)
        best = entropies.argmin(axis=1)
        lowest = entropies[np.arange(len(block)), best]
        spread = models.deviation[best] * (1 + 10 / np.sqrt(np.maximum(counts, 1)))
        usual = np.maximum(models.mean[best] + REJECT_DEVIATIONS * spread, (models.mean[best] - models.floor) / 2)
        found += names[np.where(counts > 0, best, len(names) - 1)].tolist()
        scores.append(np.where(counts > 0, models.confidence(entropies).max(axis=1), 0.0))
        accepted.append((counts > 0) & (lowest <= usual))
    return found, np.concatenate(scores), np.concatenate(accepted)


def _predict(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, scores, accepted = decisions(batch["text"].to_pylist(), models)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(found, pa.string()), pa.array(scores), pa.array(accepted)],
            ["doc_id", "lang_pred", "score", "accepted"])


def identified(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` of every row; only ``text`` decides.

    A null text, or one without letters, gets ``und``, a score of 0 and isn't
    accepted. ``accepted`` is false, too, for text unlike any language.
    """
    small_batches(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(
        partial(_predict, models=models), "doc_id long, lang_pred string, score double, accepted boolean")


def _accept(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(decisions(batch["text"].to_pylist(), models)[2]))


def recognised(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows of ``documents`` whose text is accepted, with all their columns."""
    small_batches(documents.sparkSession)
    return documents.mapInArrow(partial(_accept, models=models), documents.schema)


def learning_rows(documents: DataFrame) -> DataFrame:
    """The labelled documents that models may learn from."""
    return documents.where(~held_out(F.col("doc_id")))
