"""Alignment of two tokenizers' tokens over the same texts.

``write_both_ids`` stores the token ids of both tokenizers.  Tokens of the two link where
their bytes overlap, and places where tokens of both end cut a text into groups.  Links and
cuts are found in lockstep: one vector holds a pair of token pointers for every document of
a batch (long documents have one for each stretch), every step emits a link for each of
them and moves the pointer whose token ends first, or both at a cut, and documents that are
through leave the vector.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.byte_pairs import PairMerger, Vocabulary, ids_of_texts, tokenizer_text
from tillroll.llm.logistic import release_memory
from tillroll.llm.pieces import REMEMBERED, PieceIds, text_groups
from tillroll.llm.text import Texts, texts_of
from tillroll.session import broadcast_if_small, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tokens of a document that one pair of pointers passes; the steps of a batch are bounded by it.
STRETCH = 256
#: Tokens aligned at a time; a longer document is aligned alone.
TOKENS_AT_ONCE = 250_000
#: At most this many id pairs can each hold this share of all links; they travel to every task.
FREQUENT_PAIRS = 1_000_000
#: Bits of a token id in the number of an id pair.
ID_BITS = 22


class SpacedPieces:
    """Encodes pieces of texts with a sentencepiece model that puts a space before every text.

    Pieces begin with a space or line feed after which no token of the model reaches back.
    A piece whose tokens do not spell it out gets the id -1.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        tokens = [self.model.id_to_piece(i).replace("▁", " ") for i in range(self.model.get_piece_size())]
        if any(" " in t.lstrip(" ") or "\n" in t[1:] for t in tokens):
            raise ValueError("tokens that reach over spaces are not supported")
        self.tokens = [bytes([int(t[3:5], 16)]) if self.model.is_byte(i) else t.encode() for i, t in enumerate(tokens)]
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)

    def __call__(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The model adds the space itself; before a line feed its token goes again.
        found = self.model.encode([p[p[:1] == b" " :].decode() for p in pieces], num_threads=1)
        listed = [ids if p[:1] == b" " else ids[1:] for p, ids in zip(pieces, found)]
        tokens = self.tokens
        listed = [ids if b"".join([tokens[i] for i in ids]) == p else [-1] for p, ids in zip(pieces, listed)]
        return np.fromiter((i for ids in listed for i in ids), np.int64), np.array([len(ids) for ids in listed], np.int64)


def _common_starts(texts: Texts) -> np.ndarray:
    """Starts of texts, and of single spaces and line feeds between visible characters: tokens of both kinds begin there."""
    data = texts.data
    start = np.zeros(len(data), bool)
    # White space outside ASCII begins with one of these bytes.
    lead = (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
    seen = (data > 0x20) & (data != 0x7F) & ~lead
    seen[1:] &= ~lead[:-1]
    seen[2:] &= ~lead[:-2]
    start[1:-1] = seen[:-2] & seen[2:] & ((data[1:-1] == 0x20) | (data[1:-1] == 0x0A))
    start[texts.starts[texts.ends > texts.starts]] = True
    return np.flatnonzero(start)


def id_kind(size: int) -> np.dtype:
    """How ids of a vocabulary of that size are stored: little-endian, of 16 bits if they fit, else of 32."""
    return np.dtype("<u2" if size <= 1 << 16 else "<u4")


def _packed(ids: np.ndarray, counts: np.ndarray, kind: np.dtype) -> pa.Array:
    bounds = np.append(0, np.cumsum(counts)) * kind.itemsize
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype(kind))]).cast(pa.binary())


def write_both_ids(
    docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", byte_level: str | None = None, spaced: str | None = None
) -> None:
    """Write (row, doc_id, a_ids, b_ids): the token ids of a space and every whole text by two tokenizers.

    ``byte_level`` is the path of a byte-level BPE file and ``spaced`` that of a
    sentencepiece model that adds the space itself (default: byte_bpe_50k.json and
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names).  Special tokens in texts
    are ordinary text.  Ids are binary (see ``id_kind``).  A null or empty text, and one that the second tokenizer does not
    spell out in full, has no ids of either.  ``row`` tells repeated document ids apart.
    """
    with open(spaced or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        carried = docs.sparkSession.sparkContext.broadcast((tokenizer_text(byte_level), file.read()))
    full = F.when(F.length(text) > 0, F.concat(F.lit(" "), F.col(text)))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("bigint").alias("doc_id"), full.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = PairMerger(carried.value[0], added_tokens=False), SpacedPieces(carried.value[1])
        a_size, b_size = len(Vocabulary(carried.value[0]).length), len(second.lengths)
        # Both number the same pieces in the same order.
        a, b = first.pieces, PieceIds(second)
        for batch, group in ((b, g) for b in batches for g in text_groups(b.column(2))):
            if len(a.known) > REMEMBERED:
                a.forget()
                b.forget()
            found = []
            for part, texts in group:
                starts = _common_starts(texts)
                pieces = np.searchsorted(starts, texts.ends) - np.searchsorted(starts, texts.starts)
                found.append((part, a.numbers(texts, starts), pieces))
            b.new = list(a.new)
            a.learn()
            b.learn()
            for part, numbers, pieces in found:
                a_ids, a_counts = ids_of_texts(a, numbers, pieces)
                b_ids, b_counts = ids_of_texts(b, numbers, pieces)
                lost = np.unique(np.searchsorted(np.cumsum(b_counts), np.flatnonzero(b_ids < 0), "right"))
                if len(lost):
                    whole = np.ones(len(pieces), bool)
                    whole[lost] = False
                    a_ids, b_ids = a_ids[np.repeat(whole, a_counts)], b_ids[np.repeat(whole, b_counts)]
                    a_counts, b_counts = a_counts * whole, b_counts * whole
                rest = batch.slice(part.start, part.stop - part.start)
                ids = [_packed(a_ids, a_counts, id_kind(a_size)), _packed(b_ids, b_counts, id_kind(b_size))]
                yield pa.RecordBatch.from_arrays([rest.column(0), rest.column(1), *ids], ["row", "doc_id", "a_ids", "b_ids"])
        a.forget()
        b.forget()
        release_memory()

    both = rows.mapInArrow(run, "row bigint, doc_id bigint, a_ids binary, b_ids binary")
    both.write.option("compression", "zstd").parquet(path)


class Links:
    """Links and cuts of documents; ``a`` and ``b`` are the ids of their tokens in a row, of which each has ``a_counts`` and ``b_counts``."""

    def __init__(self, a: np.ndarray, b: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray):
        self.a, self.b, self.a_counts, self.b_counts = a, b, a_counts, b_counts
        self.cut_a, self.cut_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        end_a, end_b = np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b])
        last = np.cumsum(a_counts)
        stretches = -(-a_counts // STRETCH)
        nth = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at_a = np.repeat(last - a_counts, stretches) + STRETCH * nth
        stop = np.minimum(at_a + STRETCH, np.repeat(last, stretches))
        at_b = np.searchsorted(end_b, np.append(0, end_a)[at_a], "right")
        links_a, links_b = [at_a[:0]], [at_b[:0]]
        while len(at_a):
            links_a.append(at_a)
            links_b.append(at_b)
            a_ends, b_ends = end_a[at_a], end_b[at_b]
            through_a, through_b = a_ends <= b_ends, b_ends <= a_ends
            cut = through_a & through_b
            self.cut_a[at_a[cut]] = self.cut_b[at_b[cut]] = True
            at_a, at_b = at_a + through_a, at_b + through_b
            left = at_a < stop
            if not left.all():
                at_a, at_b, stop = at_a[left], at_b[left], stop[left]
        self.links_a, self.links_b = np.concatenate(links_a), np.concatenate(links_b)

    def pairs(self) -> np.ndarray:
        """Id pair of every link: the id of ``a`` and that of ``b`` in one number."""
        return self.a[self.links_a].astype(np.int64) << ID_BITS | self.b[self.links_b]

    def documents(self) -> np.ndarray:
        """Document of every link."""
        return np.repeat(np.arange(len(self.a_counts)), self.a_counts)[self.links_a]

    def groups(self) -> pa.Array:
        """The ids of each document, group by group: ``a1,a2|b1;a3|b2,b3``."""
        after_a, after_b = np.flatnonzero(self.cut_a) + 1, np.flatnonzero(self.cut_b) + 1
        place_a = np.arange(len(self.a)) + np.append(0, after_b)[np.cumsum(self.cut_a) - self.cut_a]
        place_b = np.arange(len(self.b)) + after_a[np.cumsum(self.cut_b) - self.cut_b]
        ids = np.empty(len(self.a) + len(self.b), np.int64)
        mark = np.empty(len(ids), np.uint8)
        ids[place_a], ids[place_b] = self.a, self.b
        mark[place_a], mark[place_b] = np.where(self.cut_a, ord("|"), ord(",")), np.where(self.cut_b, ord(";"), ord(","))
        counts = self.a_counts + self.b_counts
        ends = np.cumsum(counts)
        digits = np.ones(len(ids), np.int64)
        for power in range(1, 8):
            digits += ids >= 10**power
        width = int(digits.max(initial=1))
        size = digits + 1
        size[ends[counts > 0] - 1] -= 1
        text = np.empty((len(ids), width + 1), np.uint8)
        for k in range(width):
            text[:, k] = ids // 10 ** np.maximum(digits - 1 - k, 0) % 10 + ord("0")
        text[np.arange(len(ids)), digits] = mark
        bounds = np.append(0, np.cumsum(size))[np.append(0, ends)]
        flat = text[np.arange(width + 1) < size[:, None]]
        return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(bounds), pa.py_buffer(flat)).cast(pa.string())


class Aligner:
    """Links of stored rows, a bounded number of tokens at a time."""

    def __init__(self, a_lengths: np.ndarray, b_lengths: np.ndarray):
        self.a_lengths, self.b_lengths = a_lengths, b_lengths

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Links]]:
        for batch in batches:
            stored = [(texts_of(batch.column(name)), id_kind(len(lengths))) for name, lengths in (("a_ids", self.a_lengths), ("b_ids", self.b_lengths))]
            bounds = [np.append(ids.starts, ids.ends[-1:]) // kind.itemsize for ids, kind in stored]
            counts = [np.diff(b) for b in bounds]
            ends = np.cumsum(counts[0])
            row = 0
            while row < len(batch):
                size = max(1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + TOKENS_AT_ONCE, "right")) - row)
                ids = [np.frombuffer(x.data, kind)[b[row] : b[row + size]] for (x, kind), b in zip(stored, bounds)]
                yield batch.slice(row, size), Links(*ids, *(c[row : row + size] for c in counts), self.a_lengths, self.b_lengths)
                row += size


def _aligner(tokens: DataFrame, byte_level: str | None, spaced: str | None):
    with open(spaced or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        lengths = Vocabulary(tokenizer_text(byte_level)).length, SpacedPieces(file.read()).lengths
    carried = tokens.sparkSession.sparkContext.broadcast(lengths)
    return lambda: Aligner(*carried.value)


def alignments(tokens: DataFrame, byte_level: str | None = None, spaced: str | None = None) -> DataFrame:
    """(row, doc_id, n_a, n_b, n_groups, n_links, groups) of rows that ``write_both_ids`` stored.

    ``groups`` lists the ids of both tokenizers between common ends, as in ``a1,a2|b1;a3|b2,b3``.
    """
    aligner = _aligner(tokens, byte_level, spaced)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, links in aligner()(batches):
            sums = np.append(0, np.cumsum(links.cut_a))
            ends = np.cumsum(links.a_counts)
            n_links = np.bincount(links.documents(), minlength=len(rows))
            numbers = [links.a_counts, links.b_counts, sums[ends] - sums[ends - links.a_counts], n_links]
            columns = [rows.column("row"), rows.column("doc_id"), *(pa.array(n, pa.int64()) for n in numbers), links.groups()]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])

    return tokens.mapInArrow(run, "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string")


def pair_counts(tokens: DataFrame, byte_level: str | None = None, spaced: str | None = None) -> DataFrame:
    """(pair, n, best): links of every id pair in all rows, and whether no pair with the same second id has more."""
    aligner = _aligner(tokens, byte_level, spaced)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, links in aligner()(batches):
            pairs, n = np.unique(links.pairs(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n, pa.int64())], ["pair", "n"])

    counts = materialize(tokens.select("a_ids", "b_ids").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")))
    second = F.col("pair") % (1 << ID_BITS)
    highest = counts.groupBy(second.alias("b")).agg(F.max("n").alias("highest"))
    return counts.withColumn("b", second).join(broadcast_if_small(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def link_scores(tokens: DataFrame, counts: DataFrame, byte_level: str | None = None, spaced: str | None = None) -> DataFrame:
    """(row, n_best, count_sum): links of each row whose pair is a best one, and the sum of its links' pair counts.

    ``counts`` comes from ``pair_counts``.  Pairs with a millionth of all links or more, at
    most a million, travel to the tasks; the links of the others are joined by their pair,
    so no key of that join holds more than a millionth of the links.
    """
    spark = tokens.sparkSession
    aligner = _aligner(tokens, byte_level, spaced)
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") >= F.lit(total / FREQUENT_PAIRS)
    known = counts.filter(often).toArrow().sort_by("pair")
    carried = spark.sparkContext.broadcast([np.array(known.column(name)) for name in ("pair", "n", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = carried.value
        pairs, n, best = np.append(pairs, -1), np.append(n, 0), np.append(best, False)
        for rows, links in aligner()(batches):
            of_row, link = np.divmod(np.sort(links.documents() << 2 * ID_BITS | links.pairs()), 1 << 2 * ID_BITS)
            at = np.searchsorted(pairs[:-1], link)
            at[pairs[at] != link] = len(pairs) - 1
            numbers = rows.column("row").to_numpy()
            ends = np.searchsorted(of_row, np.arange(len(rows) + 1))
            sums = [np.append(0, np.cumsum(x[at], dtype=np.int64)) for x in (best, n)]
            # Each row stands once with what its frequent pairs give, under a number that no pair has.
            own = [numbers, -1 - numbers, np.zeros(len(rows), np.int64), *(s[ends[1:]] - s[ends[:-1]] for s in sums)]
            rare = at == len(pairs) - 1
            first = np.flatnonzero(rare & np.append(True, (of_row[1:] != of_row[:-1]) | (link[1:] != link[:-1]))[: len(link)])
            key = of_row[first] << 2 * ID_BITS | link[first]
            times = np.searchsorted(of_row << 2 * ID_BITS | link, key, "right") - first
            none = np.zeros(len(first), np.int64)
            others = [numbers[of_row[first]], link[first], times, none, none]
            yield pa.RecordBatch.from_arrays([pa.array(np.append(x, y), pa.int64()) for x, y in zip(own, others)], ["row", "pair", "links", "n_best", "count_sum"])

    found = tokens.select("row", "a_ids", "b_ids").mapInArrow(run, "row bigint, pair bigint, links bigint, n_best bigint, count_sum bigint")
    joined = found.join(counts.filter(~often), "pair", "left")
    return joined.groupBy("row").agg(
        F.sum(F.col("n_best") + F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count_sum") + F.coalesce(F.col("n") * F.col("links"), F.lit(0))).alias("count_sum"),
    )
