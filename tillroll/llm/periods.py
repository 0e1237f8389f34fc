"""Runs of words that repeat with a period, such as one phrase or list printed over and over.

A run is a stretch of consecutive words that equals itself moved by its period, taken as
long as it goes.  Words one short period apart are compared directly.  Longer periods are
found on several scales: the scale of ``K`` words looks for periods from ``K / 2`` to
``K``.  It hashes every ``K`` consecutive words and keeps the smallest hash of every window
of ``K / 2`` places.  Inside a run such minima return after exactly one period, so equal
neighbours at a fitting distance seed a run, which is then extended word by word.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import with_text_result
from tillroll.llm.text import SpanHasher, Texts, Words, covered, mixed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_WORDS = 6
#: Periods that a run holds at least.
LEAST_PERIODS = 4
#: Periods up to this many words are compared directly.
SCANNED = 16

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _least(period: int) -> int:
    return max(LEAST_WORDS, LEAST_PERIODS * period)


def _scanned(words: np.ndarray, period: int) -> np.ndarray:
    """Runs (start, length, period) of one period, found by comparing all words that far apart."""
    same = np.zeros(max(0, len(words) - period) + 2, bool)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
    ok = lengths >= _least(period)
    return np.stack([starts[ok], lengths[ok], np.full(np.count_nonzero(ok), period)], axis=1)


def _doubled(pick: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """``pick`` over every ``window`` neighbours; ``window`` is a power of two."""
    step = 1
    while step < window:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _seeds(grams: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of neighbouring equal hashes among the minima of all windows."""
    least = np.zeros(len(grams) + window - 1, np.uint64)
    least[window - 1 : len(grams)] = _doubled(np.minimum, grams, window)
    chosen = np.flatnonzero(_doubled(np.maximum, least, window) == grams)
    order = chosen[np.argsort(grams[chosen], kind="stable")]
    same = grams[order[1:]] == grams[order[:-1]]
    return order[:-1][same], (order[1:] - order[:-1])[same]


def _reach(words: np.ndarray, at: int, period: int, way: int) -> int:
    """How many places from ``at`` on, in direction ``way``, equal the word one period later."""
    done, size = 0, 4 * period
    while True:
        low, high = (at + done, min(at + done + size, len(words) - period)) if way > 0 else (max(at + 1 - done - size, 0), at + 1 - done)
        if low >= high:
            return done
        differs = np.flatnonzero(words[low:high] != words[low + period : high + period])
        if len(differs):
            return done + int(differs[0] if way > 0 else high - low - 1 - differs[-1])
        done, size = done + high - low, 2 * size


def _extended(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs around the seeds; a seed inside the run found before it is passed over."""
    found, last, end = [], 0, 0
    for at, period in sorted(set(zip(places.tolist(), periods.tolist())), key=lambda seed: seed[::-1]):
        if period == last and at < end:
            continue
        start = at - _reach(words, at - 1, period, -1)
        last, end = period, at + _reach(words, at, period, 1)
        if end - start + period >= _least(period):
            found.append((start, end - start + period, period))
    return found


def periodic_runs(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) in the word ranges ``first[i]:last[i]``, by start and period.

    Starts count the words of all ranges.  The period is the smallest one, and no run
    crosses two ranges.
    """
    # A word that exists nowhere else ends every range.
    text = np.arange(len(first))
    counts = last - first
    words = np.empty(len(hashes) + len(first), np.uint64)
    words[last + text] = mixed(text.astype(np.uint64) + np.uint64(1 << 40))
    words[np.arange(len(hashes)) + np.repeat(text, counts)] = hashes
    found = [_scanned(words, period) for period in range(1, min(SCANNED, int(counts.max(initial=0)) // LEAST_PERIODS) + 1)]

    scale = 2 * SCANNED
    at = np.arange(len(words))
    sizes = np.repeat(counts, counts + 1)
    hasher = None
    while True:
        # A run of more than scale / 2 words a period has more than twice the scale.
        fits = sizes > 2 * scale
        at, sizes = at[fits], sizes[fits]
        if not len(at):
            break
        hasher = hasher or SpanHasher(words)
        grams = hasher(at, np.minimum(at + scale, len(words)))
        places, distances = _seeds(grams, scale // 2)
        near = (distances > scale // 2) & (distances <= scale)
        found.append(np.array(_extended(words, at[places[near]], distances[near]), np.int64).reshape(-1, 3))
        scale *= 2

    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of the period gives the same stretch; the smallest period stays.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, 0] -= np.searchsorted(last + text, runs[:, 0])
    return runs


def joined_words(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """The words marked in ``kept`` of each text, joined by one space."""
    sizes = (words.ends - words.starts + 1)[kept]
    stop = np.cumsum(sizes)
    total = int(stop[-1]) if len(stop) else 0
    data = np.append(texts.data, np.uint8(0x20))
    out = data[np.arange(total) + np.repeat(words.starts[kept] - stop + sizes, sizes)]
    out[stop - 1] = 0x20
    before = np.append(0, np.cumsum(kept))
    bounds = np.append(0, stop)[np.append(before[words.first], before[words.last[-1:]])]
    if np.any(bounds[1:] > bounds[:-1]):
        # The space after a text's last word goes.
        filled = bounds[1:] > bounds[:-1]
        out = np.delete(out, bounds[1:][filled] - 1)
        bounds = bounds - np.append(0, np.cumsum(filled))
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def with_periodic_runs(docs: DataFrame, result: str, text: str = "text") -> DataFrame:
    """Add ``result``: the runs of every whole text, and the text with each run cut to one period.

    ``runs`` holds start (a word number from 0), length and smallest period, in words, of
    every stretch of at least six words and four periods.  ``collapsed`` joins the words
    that stay by one space; a word goes if any run has it after its first period.  Words
    stand between white space.  A null, empty or wordless text has no runs and an empty
    ``collapsed``.  Other columns, repeated rows included, pass through.
    """

    def compute():
        def values(texts: Texts) -> pa.Array:
            words = Words(texts)
            runs = periodic_runs(words.hashes, words.first, words.last)
            gone = covered(runs[:, 0] + runs[:, 2], runs[:, 1] - runs[:, 2], len(words.starts))
            owner = np.searchsorted(words.last, runs[:, 0], "right")
            parts = [pa.array(runs[:, 0] - words.first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
            return pa.StructArray.from_arrays(
                [pa.array(words.counts.astype(np.int64)), listed, joined_words(texts, words, ~gone)], ["n_words", "runs", "collapsed"]
            )

        return values

    return with_text_result(docs, text, result, f"struct<n_words:bigint,runs:{RUNS},collapsed:string>", compute)


def strongest_run(runs: Column) -> Column:
    """The run that repeats most often (length / period, compared exactly), the first one of equals; null without runs."""
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, none, lambda best, run: F.when(best.isNull() | more(run, best), run).otherwise(best))
