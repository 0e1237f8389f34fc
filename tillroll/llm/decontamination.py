"""Finding benchmark passages in training documents with suffix arrays.

Each run of documents is a shard.  A shard's suffix array holds its word suffixes
in lexicographic order; every suffix of the benchmark items is looked up in it by
binary search, which yields all its verbatim occurrences.  Suffixes that leave the
benchmark's vocabulary before a window is complete cannot match and are not put
into the array, so it stays far smaller than the shard.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name, merged_runs, with_text_result
from tillroll.llm.text import PLAIN_WORD, Texts, Words, texts_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words of benchmark text that one block of test suffixes may hold; a larger benchmark takes several passes.
BLOCK_WORDS = 1_000_000

MATCHES = "struct<n_words:bigint,runs:array<struct<start:bigint,end:bigint>>,items:array<string>>"


class TestSuffixes:
    """All windows of a block of benchmark items, as rows of vocabulary numbers in suffix order.

    A window is ``window`` consecutive words of an item, or a shorter item as a whole.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window = window
        self.names = [i for i, _ in items]
        words = Words(texts_of(pa.array([t for _, t in items], pa.large_string())), PLAIN_WORD, lower=True)
        self.vocabulary = np.unique(words.hashes)
        ids = np.searchsorted(self.vocabulary, words.hashes) + 1
        rows, sizes, owners = [], [], []
        for item, (first, last) in enumerate(zip(words.first, words.last)):
            size = min(window, last - first)
            for start in range(first, last - size + 1) if size else ():
                rows.append(np.pad(ids[start : start + size], (0, window - size)))
                sizes.append(size)
                owners.append(item)
        self.sizes = np.array(sizes, np.int64)
        self.owners = np.array(owners, np.int64)
        self.rows = np.array(rows, np.int64).reshape(-1, window)
        self.shortest = int(self.sizes.min()) if len(sizes) else 0

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(test window, first word) of every occurrence in the shard."""
        none = np.zeros(0, np.int64)
        total = len(words.hashes)
        if not total or not len(self.sizes):
            return none, none
        at = np.searchsorted(self.vocabulary, words.hashes)
        at[at == len(self.vocabulary)] = 0
        known = self.vocabulary[at] == words.hashes
        ids = np.where(known, at + 1, 0)
        # Words up to the next unknown word or the end of the text.
        place = np.arange(total)
        stops = np.append(np.flatnonzero(~known), total)
        reach = np.minimum(stops[np.searchsorted(stops, place)], np.repeat(words.last, words.counts)) - place
        suffixes = np.flatnonzero(reach >= self.shortest)
        if not len(suffixes):
            return none, none
        column = np.arange(self.window)
        rows = ids[np.minimum(suffixes[:, None] + column, total - 1)]
        rows[column >= reach[suffixes][:, None]] = 0
        order = np.lexsort(rows.T[::-1])
        array, rows = suffixes[order], rows[order]
        low = _search(rows, self.rows, self.sizes, right=False)
        high = _search(rows, self.rows, self.sizes, right=True)
        count = high - low
        window = np.repeat(np.arange(len(self.sizes)), count)
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return window, array[np.repeat(low, count) + inside]


def _search(array: np.ndarray, tests: np.ndarray, sizes: np.ndarray, right: bool) -> np.ndarray:
    """Binary search of every test row in the sorted rows, comparing its first ``size`` words."""
    low = np.zeros(len(tests), np.int64)
    high = np.full(len(tests), len(array), np.int64)
    column = np.arange(array.shape[1])
    while (open_ := low < high).any():
        middle = (low + high) // 2
        row = array[np.minimum(middle, len(array) - 1)]
        differs = (row != tests) & (column < sizes[:, None])
        first = differs.argmax(axis=1)
        here = np.arange(len(tests))
        less = differs.any(axis=1) & (row[here, first] < tests[here, first])
        if right:
            less |= ~differs.any(axis=1)
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


def _matches(tests: TestSuffixes, texts: Texts) -> pa.Array:
    words = Words(texts, PLAIN_WORD, lower=True)
    window, start = tests.occurrences(words)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, start, 1)
    np.subtract.at(change, start + tests.sizes[window], 1)
    hit = np.cumsum(change[:-1]) > 0
    edges = np.zeros(len(hit) + 1, bool)
    edges[words.first] = edges[words.last] = True  # a run ends with its text
    begins = np.flatnonzero(hit & (~np.append(False, hit[:-1]) | edges[:-1]))
    ends = np.flatnonzero(hit & (~np.append(hit[1:], False) | edges[1:])) + 1
    text_of_run = np.searchsorted(words.last, begins, "right")
    runs = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text_of_run, np.arange(len(texts) + 1)), pa.int32()),
        pa.StructArray.from_arrays(
            [pa.array(begins - words.first[text_of_run]), pa.array(ends - words.first[text_of_run])], ["start", "end"]
        ),
    )
    owner = np.unique(
        np.stack([np.searchsorted(words.last, start, "right"), tests.owners[window]]).reshape(2, -1), axis=1
    )
    items = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner[0], np.arange(len(texts) + 1)), pa.int32()),
        pa.array([tests.names[i] for i in owner[1]], pa.string()),
    )
    return pa.StructArray.from_arrays([pa.array(words.counts.astype(np.int64)), runs, items], ["n_words", "runs", "items"])


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, str | None]]]:
    """Benchmark items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    for item, words in benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        block.append((item, words))
        size += len(words or "") // 2 + 1
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    result: str = "matches",
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add ``result``: word count, verbatim benchmark runs (word positions) and their items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
    lower case.  A run is a longest stretch of words inside occurrences of test
    windows.  A null or empty text has no words; an empty benchmark matches
    nothing; repeated items count once by their id.  A benchmark larger than one
    block is searched block by block and the findings are merged.
    """
    out = docs
    names = []
    for block in _blocks(benchmark, item_id, item_text):
        tests = TestSuffixes(block, window)
        name = free_name(out, "_found")
        out = with_text_result(out, text, name, MATCHES, lambda tests=tests: lambda texts: _matches(tests, texts))
        names.append(name)
    if not names:
        nothing = TestSuffixes([], window)
        names = [free_name(out, "_found")]
        out = with_text_result(out, text, names[0], MATCHES, lambda: lambda texts: _matches(nothing, texts))
    runs = F.concat(*[F.col(n)["runs"] for n in names])
    merged = F.struct(
        F.col(names[0])["n_words"].alias("n_words"),
        (merged_runs(runs) if len(names) > 1 else runs).alias("runs"),
        F.array_sort(F.array_distinct(F.concat(*[F.col(n)["items"] for n in names]))).alias("items"),
    )
    return out.withColumn(result, merged).drop(*[n for n in names if n != result])


def hit_words(result: str = "matches") -> Column:
    """Words inside the runs of a result."""
    return F.aggregate(F.col(result)["runs"], F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    name = free_name(docs, "_matches")
    found = with_benchmark_matches(docs, benchmark, result=name, **options)
    return found.filter(F.size(F.col(name)["runs"]) == 0).select(*docs.columns)
