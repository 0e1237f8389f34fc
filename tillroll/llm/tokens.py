"""Token ids of documents in a compact binary format.

Ids are cut into blocks of 256.  A block stores its minimum once and every id's distance
to it in as many bits as nine tenths of the distances need; the distances that need more
are patched from an exception list.  A segment starts with the index of its blocks, so
any id is found without decoding what stands before it.  Segments are rows of a table in
ascending document order, which Spark writes to any storage it knows.
"""

from __future__ import annotations

import os
import struct
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.logistic import release_memory
from tillroll.llm.text import CHUNK_BYTES, SpanHasher, Texts, chunks
from tillroll.session import shuffle_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 256
PERCENTILE = 0.9
SEGMENT_IDS = 1 << 20
#: Word pieces whose ids one task remembers; beyond them it starts anew.
REMEMBERED_PIECES = 1_000_000

MAGIC = b"PFR1"
HEADER = "<4sQI"
HEADER_BYTES = struct.calcsize(HEADER)
#: Per block: smallest id, bits per distance, number of exceptions, start of its bytes.
INDEX = np.dtype([("low", "<u4"), ("bits", "u1"), ("exceptions", "<u2"), ("start", "<u4")])

SEGMENTS = "part int, segment int, n_ids bigint, doc_ids binary, lengths binary, ids binary"


def pack(ids: np.ndarray) -> bytes:
    """Encode ids below 2^32 as blocks with their index."""
    count = -(-len(ids) // BLOCK)
    padded = np.full(count * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    padded[: len(ids)] = ids
    blocks = padded.reshape(count, BLOCK)
    index = np.zeros(count, INDEX)
    index["low"] = blocks.min(axis=1) if count else 0
    distance = blocks - index["low"][:, None]
    common = np.partition(distance, int(PERCENTILE * (BLOCK - 1)), axis=1)[:, int(PERCENTILE * (BLOCK - 1))]
    bits = np.frexp(common.astype(np.float64))[1]
    index["bits"] = bits
    above = distance >> bits[:, None].astype(np.uint64).astype(np.uint32) if count else distance
    above[bits == 32] = 0
    index["exceptions"] = np.count_nonzero(above, axis=1)
    sizes = BLOCK // 8 * bits.astype(np.int64) + 5 * index["exceptions"].astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    index["start"] = starts
    out = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(bits[bits > 0]):
        at = np.flatnonzero(bits == width)
        wide = np.unpackbits(distance[at].astype("<u4").view(np.uint8).reshape(len(at), BLOCK, 4), axis=2, bitorder="little", count=int(width))
        packed = np.packbits(wide.reshape(len(at), -1), axis=1, bitorder="little")
        out[starts[at][:, None] + np.arange(packed.shape[1])] = packed
    row, column = np.nonzero(above)
    if len(row):
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        begin = starts[row] + BLOCK // 8 * bits[row] + 5 * nth
        out[begin] = column
        out[begin[:, None] + np.arange(1, 5)] = above[row, column].astype("<u4").view(np.uint8).reshape(-1, 4)
    return struct.pack(HEADER, MAGIC, len(ids), count) + index.tobytes() + out.tobytes()


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive; default all); only the blocks that hold them are decoded."""
    magic, total, count = struct.unpack_from(HEADER, data)
    if magic != MAGIC:
        raise ValueError("not a token segment")
    last = total if last is None else min(last, total)
    if first >= last:
        return np.zeros(0, np.uint32)
    index = np.frombuffer(data, INDEX, count, HEADER_BYTES)[first // BLOCK : -(-last // BLOCK)]
    body = np.frombuffer(data, np.uint8, offset=HEADER_BYTES + count * INDEX.itemsize)
    starts, bits = index["start"].astype(np.int64), index["bits"].astype(np.int64)
    out = np.zeros((len(index), BLOCK), np.uint32)
    for width in np.unique(bits[bits > 0]):
        at = np.flatnonzero(bits == width)
        packed = body[starts[at][:, None] + np.arange(BLOCK // 8 * width)]
        wide = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(at), BLOCK, width)
        full = np.packbits(wide, axis=2, bitorder="little")
        bytes4 = np.zeros((len(at), BLOCK, 4), np.uint8)
        bytes4[:, :, : full.shape[2]] = full
        out[at] = bytes4.view("<u4")[:, :, 0]
    exceptions = index["exceptions"].astype(np.int64)
    row = np.repeat(np.arange(len(index)), exceptions)
    if len(row):
        nth = np.arange(len(row)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
        begin = starts[row] + BLOCK // 8 * bits[row] + 5 * nth
        above = np.ascontiguousarray(body[begin[:, None] + np.arange(1, 5)]).view("<u4")[:, 0]
        out[row, body[begin]] |= above << bits[row].astype(np.uint32)
    out += index["low"][:, None]
    skipped = first // BLOCK * BLOCK
    return out.ravel()[first - skipped : last - skipped]


class PieceEncoder:
    """Encodes texts piece by piece and remembers each piece's ids.

    A byte-level tokenizer of this family always cuts a text before a single space
    between two visible characters, between a letter and punctuation, and between a
    lone line feed and a letter.  A text's ids are therefore those of its pieces in a row,
    and pieces repeat much more often than texts do.  A text that holds an added token,
    such as <|endoftext|>, is one piece, as these tokens are found before any cut.
    """

    def __init__(self, tokenizer: str):
        import re

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added) or b"(?!)")
        self.model = self.tokenizer.model
        # One word of Latin letters is one unit of the merge model, in its alphabet of 256 characters:
        # printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards in order.
        self.word = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+").fullmatch
        hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        self.alphabet = {byte: 0x100 + n for n, byte in enumerate(hidden)}
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.bounds = np.zeros(1 << 20, np.int64)

    def piece(self, data: bytes) -> list[int]:
        text = data.decode()
        if self.word(text) and not self.added.search(data):
            return [t.id for t in self.model.tokenize(data.decode("latin-1").translate(self.alphabet))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def learn(self, keys: list[int], pieces: list[bytes]) -> None:
        found = [self.piece(p) for p in pieces]
        ids = np.fromiter((x for f in found for x in f), np.uint32)
        n, m = len(self.known), len(keys)
        begin = self.bounds[n]
        if begin + len(ids) > len(self.ids):
            self.ids = np.append(self.ids, np.zeros(len(self.ids) + len(ids), np.uint32))
        if n + m >= len(self.bounds):
            self.bounds = np.append(self.bounds, np.zeros(len(self.bounds) + m, np.int64))
        self.ids[begin : begin + len(ids)] = ids
        self.bounds[n + 1 : n + 1 + m] = begin + np.cumsum([len(f) for f in found])
        self.known.update(zip(keys, range(n, n + m)))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        data = texts.data
        starts = self.piece_starts(texts)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        listed = keys.tolist()
        known = self.known
        new = [i for i, k in enumerate(listed) if k not in known]
        raw = data.tobytes()
        self.learn(
            [listed[i] for i in new],
            [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())] if new else [],
        )
        number = np.fromiter(map(known.__getitem__, listed), np.int64, len(listed))[which]
        begin, count = self.bounds[number], self.bounds[number + 1] - self.bounds[number]
        stop = np.cumsum(count)
        ids = self.ids[np.arange(stop[-1]) + np.repeat(begin - stop + count, count)]
        sums = np.append(0, stop)
        return ids, sums[np.searchsorted(starts, texts.ends)] - sums[np.searchsorted(starts, texts.starts)]

    def piece_starts(self, texts: Texts) -> np.ndarray:
        """Text starts, and the places inside texts where the tokenizer surely cuts."""
        data = texts.data
        split = np.zeros(len(data), bool)
        if len(data) > 4:
            # Characters with these first bytes may be white space outside ASCII.
            doubt = (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
            visible = (data > 0x20) & (data != 0x7F) & ~doubt
            visible[1:] &= ~doubt[:-1]
            visible[2:] &= ~doubt[:-2]
            letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
            mark = (data > 0x20) & (data < 0x7F) & ~letter & ~((data >= 0x30) & (data <= 0x39)) & (data != 0x27)
            split[1:-1] = (data[1:-1] == 0x20) & visible[:-2] & visible[2:]
            split[1:] |= letter[:-1] & mark[1:]
            split[2:] |= visible[:-2] & (data[1:-1] == 0x0A) & letter[2:]
        found = np.array([m.start() for m in self.added.finditer(data.tobytes())], np.int64)
        for whole in np.unique(np.searchsorted(texts.starts, found, "right") - 1):
            split[texts.starts[whole] : texts.ends[whole]] = False
        split[texts.starts[texts.ends > texts.starts]] = True
        return np.flatnonzero(split)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending document order.

    ``tokenizer`` is the path of a byte-level BPE file (default: byte_bpe_50k.json in
    the folder that TOKENIZER_DIR names); its content travels with the job.  A null
    text is empty.  Repeated document ids stand next to each other.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        carried = docs.sparkSession.sparkContext.broadcast(file.read())
    parts = shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = PieceEncoder(carried.value)
        part, segment = TaskContext.get().partitionId(), 0
        kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            numbers, lengths, ids = (np.concatenate(x) for x in zip(*kept))
            row = [[part], [segment], [len(ids)], [numbers.tobytes()], [lengths.tobytes()], [pack(ids)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            names = [c.split(" ")[0] for c in SEGMENTS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            numbers = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for at, texts in chunks(batch.column(1), 2 * CHUNK_BYTES):
                ids, lengths = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id).astype(np.uint32)
                kept.append((numbers[at], lengths + 1, ids))
                if sum(len(k[2]) for k in kept) >= SEGMENT_IDS:
                    yield packed()
                    kept, segment = [], segment + 1
        if kept:
            yield packed()
        # The worker process lives on after its task.
        encoder = kept = None
        release_memory()

    rows.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_tokens(segments: DataFrame) -> DataFrame:
    """One row per document from written segments: where its ids start among all, how many, and their CRC-32."""
    part = segments.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    # One row per written partition, so the ordered window and the broadcast are bounded by their number.
    before = part.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    starts = segments.select("part", "segment", inside.alias("inside"))
    starts = starts.join(F.broadcast(before), "part").select("part", "segment", (F.col("before") + F.col("inside")).alias("start"))
    rows = segments.join(starts, ["part", "segment"]).select("start", "doc_ids", "lengths", "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, numbers, lengths, data in zip(*batch.columns):
                counts = np.frombuffer(lengths.as_py(), np.int64)
                ends = np.cumsum(counts)
                ids = unpack(data.as_py()).astype("<u4")
                crc = [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.frombuffer(numbers.as_py(), np.int64)),
                        pa.array(ends - counts + start.as_py()),
                        pa.array(counts),
                        pa.array(crc, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )
        release_memory()

    return rows.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
