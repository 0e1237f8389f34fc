"""Document quality: counts that rule junk out, and a learned verdict on the rest.

The verdict is a logistic regression over hashed word and character n-grams, fitted
on labelled documents and calibrated to probabilities on labelled documents that the
fit has not seen.  Texts are scored in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import carried, free_name, with_text_result
from tillroll.llm.logistic import SparseRows, fit_calibration, fit_logistic, sigmoid
from tillroll.llm.text import SpanHasher, Texts, Words, covered, ngram_hashes, per_text, within

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 17
#: Labelled documents that the fit reads at most; a seeded hash of the document picks them.
SAMPLE_DOCUMENTS = 2_000
#: Calibrated probability of good quality from which a document is kept.
KEEP_FROM = 0.5

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT = f"struct<{','.join(f'{c}:bigint' for c in COUNTS)},base_failed:boolean,probability:double,kept:boolean>"


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Mask of the keys that occur twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = np.unique(twice)
    at = np.searchsorted(twice, keys)
    at[at == len(twice)] = 0
    return twice[at] == keys


def text_counts(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text."""
    data, owner = texts.data, words.text_of()
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    salt = owner.astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D)
    n = REPEAT_WINDOW
    window = ngram_hashes(words.hashes, n)
    valid = np.flatnonzero(within(words.first, words.last, n, len(words.hashes)))
    again = valid[_repeated(window[valid] + salt[valid])]
    in_repeat = covered(again, n, len(owner))

    newline = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([texts.starts, newline + 1]))
    line_text = np.searchsorted(texts.starts, starts, "right") - 1
    # A line feed that ends a text starts an empty line, not a line of the next text.
    ends = np.sort(np.concatenate([texts.ends, newline]))
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, line_text = starts[has_word], ends[has_word], line_text[has_word]
    line = words.hasher(starts, ends) + line_text.astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D)
    _, first = np.unique(line, return_index=True)
    extra = np.ones(len(line), np.int64)
    extra[first] = 0
    return {
        "n_words": words.counts,
        "word_chars": per_text(characters[words.ends] - characters[words.starts], words.first, words.last),
        "n_symbols": per_text(_SYMBOL[data], texts.starts, texts.ends),
        "n_dup_lines": np.bincount(line_text, extra, len(texts)).astype(np.int64),
        "n_repeat_words": per_text(in_repeat, words.first, words.last),
    }


def _feature_groups(texts: Texts, words: Words) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed feature numbers with their ranges per text: words, word pairs, and 3 and 4 bytes of text."""
    shift = np.uint64(64 - BITS)
    groups = [((words.hashes >> shift).astype(np.int64), words.first, words.last)]
    pairs = (ngram_hashes(words.hashes, 2) >> shift).astype(np.int64)
    groups.append((pairs, np.minimum(words.first, len(pairs)), np.clip(words.last - 1, np.minimum(words.first, len(pairs)), len(pairs))))
    wide = texts.data.astype(np.uint32)
    for n, factor in ((3, 0x9E3779B1), (4, 0x85EBCA77)):
        size = max(0, len(wide) - n + 1)
        packed = np.zeros(size, np.uint32)
        for k in range(n):
            packed = (packed << np.uint32(8)) | wide[k : k + size]
        hashed = ((packed * np.uint32(factor)) >> np.uint32(32 - BITS)).astype(np.int64)
        first = np.minimum(texts.starts, size)
        groups.append((hashed, first, np.clip(texts.ends - n + 1, first, size)))
    return groups


def _sparse(texts: Texts) -> list[np.ndarray]:
    """Distinct feature numbers and relative frequencies of each text, packed for the fit."""
    groups = _feature_groups(texts, Words(texts))
    out = []
    for i in range(len(texts)):
        total = np.zeros(0, np.int64)
        share = np.zeros(0)
        for g, (numbers, first, last) in enumerate(groups):
            found, count = np.unique(numbers[first[i] : last[i]], return_counts=True)
            total = np.append(total, found + (g << BITS))
            share = np.append(share, count / max(1, count.sum()))
        out.append((total.astype(np.int32), share.astype(np.float32)))
    return out


class QualityModel:
    """Weights per feature group and number, and the calibration of their sum."""

    def __init__(self, weights: np.ndarray, bias: float, slope: float, offset: float):
        self.weights = weights.reshape(-1, 1 << BITS).astype(np.float32)
        self.bias, self.slope, self.offset = bias, slope, offset

    def probabilities(self, texts: Texts, words: Words) -> np.ndarray:
        score = np.full(len(texts), self.bias)
        for weights, (numbers, first, last) in zip(self.weights, _feature_groups(texts, words)):
            score += per_text(weights[numbers], first, last) / np.maximum(last - first, 1)
        return sigmoid(self.slope * score + self.offset)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample: int = SAMPLE_DOCUMENTS,
) -> QualityModel | None:
    """Fit on at most ``sample`` labelled documents (label 1: good); null without both classes.

    Executors turn the sampled texts into feature counts; only these reach the driver.
    """
    known = labels.filter(F.col(label).isNotNull()).select(doc_id, F.col(label).cast("double").alias("_label"))
    chosen = known.orderBy(F.xxhash64(F.col(doc_id), F.lit(11)), doc_id).limit(sample)
    joined = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id).select("_label", text)

    def compute():
        def values(texts: Texts) -> pa.Array:
            rows = _sparse(texts)
            return pa.StructArray.from_arrays(
                [pa.array([f.tobytes() for f, _ in rows], pa.binary()), pa.array([v.tobytes() for _, v in rows], pa.binary())],
                ["f", "v"],
            )

        return values

    rows = with_text_result(joined, text, "_row", "struct<f:binary,v:binary>", compute).select("_label", "_row.*").collect()
    rows = sorted(rows, key=lambda r: (r[0], bytes(r[1])))
    truth = np.array([r[0] for r in rows])
    if len(set(truth)) < 2:
        return None
    features = [np.frombuffer(r[1], np.int32) for r in rows]
    values = [np.frombuffer(r[2], np.float32) for r in rows]
    test = np.arange(len(rows)) % 4 == 3

    def pick(mask: np.ndarray) -> SparseRows:
        at = np.flatnonzero(mask)
        bounds = np.cumsum([0, *(len(features[i]) for i in at)])
        return SparseRows(np.concatenate([features[i] for i in at]), np.concatenate([values[i] for i in at]), bounds)

    weights, bias = fit_logistic(pick(~test), truth[~test], 4 << BITS)
    slope, offset = fit_calibration(pick(test).scores(weights) + bias, truth[test])
    return QualityModel(weights, bias, slope, offset)


def with_quality(
    docs: DataFrame,
    model: QualityModel | None,
    result: str = "quality_check",
    text: str = "text",
    keep_from: float = KEEP_FROM,
) -> DataFrame:
    """Add ``result``: the counts, ``base_failed``, the probability of good quality and ``kept``.

    Base rules fail texts of fewer than 20 words (null and empty ones included) and
    those of which over 30% of the words lie in repeated eight-word windows.
    Without a model, every text that passes them is kept.
    """
    sent = carried(docs, model)

    def compute():
        fitted = sent()

        def values(texts: Texts) -> pa.Array:
            words = Words(texts)
            counts = text_counts(texts, words)
            failed = (counts["n_words"] < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
            )
            good = fitted.probabilities(texts, words) if fitted else np.ones(len(texts))
            columns = [pa.array(np.asarray(counts[c], np.int64)) for c in COUNTS]
            columns += [pa.array(failed), pa.array(good), pa.array(~failed & (good >= keep_from))]
            return pa.StructArray.from_arrays(columns, [*COUNTS, "base_failed", "probability", "kept"])

        return values

    return with_text_result(docs, text, result, RESULT, compute)


def good_documents(docs: DataFrame, model: QualityModel | None, **options) -> DataFrame:
    """The kept documents, with their own columns."""
    name = free_name(docs, "_quality")
    return with_quality(docs, model, result=name, **options).filter(F.col(name)["kept"]).select(*docs.columns)
