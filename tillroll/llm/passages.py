"""Byte passages that repeat anywhere in a corpus, found with a sparse suffix array.

Any passage of 100 bytes holds one position that its content alone selects, so copies of
the passage select the same one.  Only suffixes at selected positions go into the array:

1. Texts are packed into chunks.
2. The leading tokens of the selected suffixes (fingerprints of 32 bytes) are compared
   over the corpus by ranges; those that stand once cannot start a repeated passage.
3. The other suffixes, with the text around them, are partitioned by ranges of their
   leading token.  Equal passages meet in one range, where the passages are sorted; of
   equal neighbours all but the earliest are repeats.
4. The repeats return to their chunks, where overlapping ones are joined.

Suffixes are sorted by fingerprints, not by alphabet, as only equal ones matter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.logistic import release_memory
from tillroll.llm.text import CHUNK_BYTES, SpanHasher, chunks, covered, mixed
from tillroll.session import materialize, shuffle_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PASSAGE = 100
TOKEN = 32
_PLACE_BITS = np.uint64(28)
#: Chunks whose share of tokens one range compares at a time.
RANGE_CHUNKS = 32
#: Suffixes that one range should hold.
RANGE_SUFFIXES = 50_000

CHUNKS = "chunk bigint, doc_ids binary, bounds binary, text binary"


class Selected:
    """Selected positions of a chunk: their tokens, and the passages that selected each.

    The passages that start from ``low[i]`` to ``high[i]`` selected position ``i``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.hasher = SpanHasher(data)
        self.low = self.high = np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.uint64)
        total = len(data) - PASSAGE + 1
        if total <= 0:
            return
        place = np.arange(len(data) - TOKEN + 1)
        least = self.hasher(place, place + TOKEN)
        # The smallest fingerprint of a passage is selected, the leftmost of equal ones.
        least = (least >> _PLACE_BITS << _PLACE_BITS) | place.astype(np.uint64)
        width, reach = PASSAGE - TOKEN + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        inside = np.ones(total, bool)
        for end in bounds[1:-1]:
            inside[max(0, end - PASSAGE + 1) : end] = False
        start = np.flatnonzero(inside)
        if not len(start):
            return
        at = (least[start] & np.uint64((1 << 28) - 1)).astype(np.int64)
        new = np.flatnonzero(np.diff(at, prepend=-1))
        self.low, self.high = start[new], start[np.append(new[1:], len(start)) - 1]
        # Selected fingerprints are small numbers; mixed again they spread evenly over all ranges.
        self.tokens = mixed(self.hasher(at[new], at[new] + TOKEN))


def even_edges(ranges: int) -> np.ndarray:
    """Where all ranges of tokens but the first begin."""
    return (np.arange(1, ranges, dtype=np.float64) / ranges * 2.0**64).astype(np.uint64)


def packed_chunks(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Whole texts (null: empty) packed into rows of about a megabyte each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        zstd = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for rows, texts in chunks(batch.column(1)):
                bounds = np.append(texts.starts, len(texts.data))
                row = [[number], [ids[rows].tobytes()], [bounds.tobytes()], [zstd.compress(texts.data.tobytes())]]
                kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds)], ["chunk", "doc_ids", "bounds", "text"])
                number += 1

    return docs.select(F.col(doc_id).cast("bigint"), text).mapInArrow(pack, CHUNKS)


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = zstandard.ZstdDecompressor().decompress(row["text"]) if row["text"] else b""
    return np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["bounds"], np.int64), np.frombuffer(data, np.uint8)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}


def repeated_tokens(packed: DataFrame, ranges: int) -> DataFrame:
    """(chunk, tokens): leading tokens of a chunk that other chunks have too."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = even_edges(ranges)
        for row in _rows(batches):
            _, bounds, data = _unpacked(row)
            tokens = np.unique(Selected(data, bounds).tokens)
            parts = np.split(tokens, np.searchsorted(tokens, edges))
            found = [(k, row["chunk"], p.tobytes()) for k, p in enumerate(parts) if len(p)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, k) for v, k in zip(zip(*found), (pa.int32(), pa.int64(), pa.binary()))], ["range", "chunk", "tokens"]
                )
        release_memory()

    def compare(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(t, np.uint64) for t in table["tokens"].to_pylist()]
        ordered = np.sort(np.concatenate(lists))
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        kept = [t[np.isin(t, twice, assume_unique=True)].tobytes() for t in lists]
        return pa.table({"chunk": table["chunk"], "tokens": pa.array(kept, pa.binary())})

    rows = packed.mapInArrow(split, "range int, chunk bigint, tokens binary")
    return rows.groupBy("range").applyInArrow(compare, "chunk bigint, tokens binary").filter("octet_length(tokens) > 0")


def _suffixes(packed: DataFrame, tokens: DataFrame, ranges: int) -> DataFrame:
    """Suffixes with a repeated token and the text around them, by range; equal ones of a chunk are sent once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd, edges = zstandard.ZstdCompressor(level=1), even_edges(ranges)
        for row in _rows(batches):
            ids, bounds, data = _unpacked(row)
            found = Selected(data, bounds)
            ordered = np.sort(found.tokens)
            twice = ordered[1:][ordered[1:] == ordered[:-1]]
            known = np.concatenate([twice, *(np.frombuffer(t, np.uint64) for t in row["tokens"] or [])])
            keep = np.flatnonzero(np.isin(found.tokens, known))
            if not len(keep):
                continue
            doc = ids[np.searchsorted(bounds[1:], found.low[keep], "right")]
            order = np.lexsort((found.low[keep], doc))
            keep, doc = keep[order], doc[order]
            low, end = found.low[keep], found.high[keep] + PASSAGE
            around = found.hasher(low, end)
            _, first, which = np.unique(around, return_index=True, return_inverse=True)
            # A later suffix with the same surroundings repeats the earlier one as a whole.
            later = first[which] != np.arange(len(keep))
            out = []
            if later.any():
                spans = np.stack([low[later], end[later]]).astype(np.uint32)
                out.append((-1 - row["chunk"] % 1009, row["chunk"], spans.tobytes(), b"", b"", b""))
            low, end, doc, token = low[~later], end[~later], doc[~later], found.tokens[keep][~later]
            place = np.searchsorted(edges, token, "right")
            order = np.argsort(place, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
                text = b"".join(data[a:b].tobytes() for a, b in zip(low[part], end[part]))
                size = (end[part] - low[part]).astype(np.uint16)
                spot = low[part].astype(np.uint32)
                out.append((int(place[part[0]]), row["chunk"], spot.tobytes(), size.tobytes(), doc[part].tobytes(), zstd.compress(text)))
            kinds = (pa.int32(), pa.int64(), *[pa.binary()] * 4)
            names = ["range", "chunk", "low", "size", "doc", "around"]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*out), kinds)], names)
        release_memory()

    joined = packed.join(tokens.groupBy("chunk").agg(F.collect_list("tokens").alias("tokens")), "chunk", "left")
    return joined.mapInArrow(cut, "range int, chunk bigint, low binary, size binary, doc binary, around binary")


def _places(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, in a row."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _repeats(table: pa.Table) -> pa.Table:
    """Byte spans of the chunks whose passages stand earlier in the same range of suffixes."""
    if table["range"][0].as_py() < 0:  # repeats that their chunk has found itself
        return pa.table({"chunk": table["chunk"], "spans": table["low"]})
    rows = table.to_pylist()
    low = np.concatenate([np.frombuffer(r["low"], np.uint32) for r in rows]).astype(np.int64)
    size = np.concatenate([np.frombuffer(r["size"], np.uint16) for r in rows]).astype(np.int64)
    doc = np.concatenate([np.frombuffer(r["doc"], np.int64) for r in rows])
    chunk = np.repeat([r["chunk"] for r in rows], [len(r["size"]) // 2 for r in rows])
    text = np.frombuffer(b"".join(zstandard.ZstdDecompressor().decompress(r["around"]) for r in rows), np.uint8)
    begin = np.cumsum(size) - size
    order = np.lexsort((low, doc))
    count = (size - PASSAGE + 1)[order]
    inner = _places(count)
    keys = [np.zeros(0, np.uint64)]
    # Texts around the suffixes are hashed about a megabyte at a time.
    for part in np.split(order, np.searchsorted(np.cumsum(size[order]), np.arange(CHUNK_BYTES, size.sum(), CHUNK_BYTES))):
        around = text[np.repeat(begin[part], size[part]) + _places(size[part])]
        passages = size[part] - PASSAGE + 1
        start = np.repeat(np.cumsum(size[part]) - size[part], passages) + _places(passages)
        keys.append(SpanHasher(around)(start, start + PASSAGE))
    # Passages come earliest first, so the first of equal ones is the one to keep.
    _, first = np.unique(np.concatenate(keys), return_index=True)
    again = np.ones(len(inner), bool)
    again[first] = False
    owner = np.repeat(order, count)[again]
    at = low[owner] + inner[again]
    by_chunk = np.lexsort((at, chunk[owner]))
    at, owner = at[by_chunk], chunk[owner][by_chunk]
    edge = np.flatnonzero((np.diff(at, prepend=-9) != 1) | (np.diff(owner, prepend=-1) != 0))
    last = np.append(edge[1:], len(at)) - 1
    spans = np.stack([at[edge], at[last] + PASSAGE]).astype(np.uint32) if len(at) else np.zeros((2, 0), np.uint32)
    cuts = np.flatnonzero(np.diff(owner[edge])) + 1 if len(at) else []
    parts = np.split(np.arange(spans.shape[1]), cuts) if len(at) else []
    return pa.table(
        {
            "chunk": pa.array([int(owner[edge[p[0]]]) for p in parts], pa.int64()),
            "spans": pa.array([spans[:, p].tobytes() for p in parts], pa.binary()),
        }
    )


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, spans, kept) of every document.

    ``spans`` are the longest runs of bytes that 100-byte passages cover which also
    start earlier: in a document of smaller id, or earlier in the same one.  ``kept`` has
    the other bytes.  Texts are compared as they are, as UTF-8; a null text is empty;
    passages never cross documents.
    """
    ranges = shuffle_partitions(docs.sparkSession)
    packed = materialize(packed_chunks(docs, doc_id, text))
    tokens = materialize(repeated_tokens(packed, max(ranges, packed.count() // RANGE_CHUNKS)))
    total = tokens.agg(F.sum(F.octet_length("tokens")) / 8).first()[0] or 0
    suffixes = _suffixes(packed, tokens, max(ranges, int(total // RANGE_SUFFIXES)))
    repeats = suffixes.groupBy("range").applyInArrow(_repeats, "chunk bigint, spans binary")
    spans = repeats.groupBy("chunk").agg(F.collect_list("spans").alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, bounds, data = _unpacked(row)
            pairs = [np.frombuffer(s, np.uint32).reshape(2, -1).astype(np.int64) for s in row["spans"] or []]
            start, end = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
            gone = covered(start, end - start, len(data))
            size, runs, kept = np.diff(bounds), [], []
            for a, b in zip(bounds[:-1], bounds[1:]):
                edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                runs.append([{"start": int(x), "end": int(y)} for x, y in edges])
                kept.append(data[a:b][~gone[a:b]].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(size), pa.array(runs, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"]
            )

    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    return packed.join(spans, "chunk", "left").mapInArrow(remove, schema)
