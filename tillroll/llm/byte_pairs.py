"""Byte-pair encoding and decoding of whole texts by an index of pair occurrences.

The words of a batch of texts are cut as the tokenizer cuts them, and every different
piece is encoded once.  All new pieces of a batch are merged together: an index maps every
rule that applies somewhere to all places of its pair, the rule of lowest rank is applied
at all its places at once, and the pairs that this makes join the lists of their rules.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.pieces import REMEMBERED, PieceIds, gathered, text_groups
from tillroll.llm.text import Texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ids decoded at a time; a longer text is decoded alone.
IDS_AT_ONCE = 250_000


def tokenizer_text(path: str | None) -> str:
    """Content of a tokenizer file (default: byte_bpe_50k.json in the folder that TOKENIZER_DIR names)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _alphabet() -> dict[str, int]:
    """Byte of each character in byte-level vocabularies: printable Latin-1 stands for itself, the rest follows from U+0100."""
    hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {chr(b): b for b in range(256) if b not in hidden} | {chr(0x100 + n): b for n, b in enumerate(hidden)}


class Vocabulary:
    """Bytes of every token id of a byte-level tokenizer file."""

    def __init__(self, tokenizer: str):
        rules = json.loads(tokenizer)
        alphabet = _alphabet()
        tokens = {i: bytes(alphabet[c] for c in token) for token, i in rules["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in rules["added_tokens"]}
        listed = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.length = np.array([*map(len, listed), 0], np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(listed), np.uint8)

    def lengths(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of each id; an unknown id has none."""
        return self.length[self._known(ids)]

    def joined(self, ids: np.ndarray) -> np.ndarray:
        ids = self._known(ids)
        return gathered(self.data, self.begin[ids], self.length[ids])

    def _known(self, ids: np.ndarray) -> np.ndarray:
        return np.where((ids >= 0) & (ids < len(self.length)), ids, len(self.length) - 1)


class PairMerger:
    """Encodes texts with the merge rules of a byte-level tokenizer file.

    With ``added_tokens`` the file's added tokens, such as <|endoftext|>, are found in
    texts before any cut; without, their text is ordinary.
    """

    def __init__(self, tokenizer: str, added_tokens: bool = True):
        from tokenizers import Tokenizer

        rules = json.loads(tokenizer)
        model, cutter, added = rules["model"], rules["pre_tokenizer"] or {}, rules["added_tokens"]
        plain = not rules["normalizer"] and cutter.get("type") == "ByteLevel" and cutter["use_regex"] and not cutter["add_prefix_space"]
        if not plain or model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.cut = Tokenizer.from_str(tokenizer).pre_tokenizer.pre_tokenize_str
        #: One word of ASCII letters is never cut; its space has a character of its own.
        self.word, self.space = re.compile(b" ?[A-Za-z]+").fullmatch, next(c for c, b in _alphabet().items() if b == 0x20)
        self.added = {t["content"].encode(): t["id"] for t in added} if added_tokens else {}
        self.find_added = re.compile(b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or b"(?!)")

        vocab = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left, self.right = (np.array([vocab[m[side]] for m in merges], np.int64) for side in (0, 1))
        self.product = np.array([vocab[a + b] for a, b in merges], np.int64)
        made = np.full(max(vocab.values()) + 1, -1)
        made[self.product[::-1]] = np.arange(len(merges))[::-1]
        if (np.maximum(made[self.left], made[self.right]) >= np.arange(len(merges))).any() or len(np.unique(self.product)) < len(merges):
            raise ValueError("merge rules must build on earlier ones")
        self.size = len(made)
        pairs = self.left * self.size + self.right
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.symbol = np.zeros(0x200, np.int64)
        for c in _alphabet():
            self.symbol[ord(c)] = vocab[c]
        self.pieces = PieceIds(self.encoded_pieces)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the rule for each pair of ids, or -1."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (left >= 0) & (right >= 0), self.order[at], -1)

    def merged(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Apply all rules to rows of symbols; ``last`` marks the end of each row.  Symbols that were merged away are -1."""
        n = len(ids)
        # Place n ends every row; nothing matches it.
        ids = np.append(ids, -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[:-1][last] = after[n] = n
        before[:-1][np.append(True, last[:-1])[:n]] = n
        places: dict[int, list[np.ndarray]] = {}
        ready: list[int] = []

        def enlist(at: np.ndarray) -> None:
            rank = self.ranks(ids[at], ids[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(at)]
            for r, a, b in zip(rank[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if r in places:
                    places[r].append(at[a:b])
                else:
                    places[r] = [at[a:b]]
                    heapq.heappush(ready, r)

        enlist(np.arange(n))
        while ready:
            rule = heapq.heappop(ready)
            at = np.unique(np.concatenate(places.pop(rule)))
            at = at[(ids[at] == self.left[rule]) & (ids[after[at]] == self.right[rule])]
            if self.left[rule] == self.right[rule] and len(at) > 1:
                # In a row of equal symbols every second pair overlaps the one before it.
                nth = np.arange(len(at))
                fresh = np.append(True, after[at[:-1]] != at[1:])
                at = at[(nth - np.maximum.accumulate(np.where(fresh, nth, 0))) % 2 == 0]
            gone = after[at]
            ids[at], ids[gone] = self.product[rule], -1
            after[at] = after[gone]
            before[after[at]] = at
            enlist(np.append(before[at], at))
        return ids[:n]

    def encoded_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the count of each."""
        units, sizes = [], []
        special = {k: self.added[p] for k, p in enumerate(pieces) if p in self.added}
        for k, piece in enumerate(pieces):
            if k not in special and self.word(piece):
                cut = [piece.decode().replace(" ", self.space)]
            else:
                cut = [] if k in special else [unit for unit, _ in self.cut(piece.decode())]
            units += cut
            sizes.append(sum(map(len, cut)))
        symbols = self.symbol[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)]
        last = np.zeros(len(symbols), bool)
        last[np.cumsum([len(u) for u in units], dtype=np.int64) - 1] = True
        ids = self.merged(symbols, last)
        ends = np.cumsum(sizes, dtype=np.int64)
        live = np.append(0, np.cumsum(ids >= 0))
        count = live[ends] - live[ends - sizes]
        ids = ids[ids >= 0]
        if special:
            at = np.fromiter(special, np.int64)
            ids = np.insert(ids, np.cumsum(count)[at], list(special.values()))
            count[at] = 1
        return ids, count

    def piece_starts(self, texts: Texts) -> np.ndarray:
        """Starts of texts and added tokens, and the places around single spaces and line feeds where a unit surely ends."""
        data = texts.data
        start = np.zeros(len(data) + 1, bool)
        # White space outside ASCII begins with one of these bytes.
        lead = (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
        visible = np.ones(len(data) + 2, bool)
        visible[:-2] = (data > 0x20) & (data != 0x7F)
        for k in range(3):
            visible[k : k + len(data)] &= ~lead
        visible = visible[: len(data)]
        letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
        if len(data) > 2:
            lone = visible[:-2] & visible[2:]
            start[1:-2] = lone & ((data[1:-1] == 0x20) | (data[1:-1] == 0x0A))
            start[2:-1] |= lone & (data[1:-1] == 0x0A)
        start[1:-1] |= letter[:-1] & ~letter[1:] & visible[1:] & (data[1:] < 0x80)
        for found in self.find_added.finditer(data.tobytes()) if self.added else ():
            # An added token never reaches over the end of its text.
            if np.searchsorted(texts.ends, found.start(), "right") == np.searchsorted(texts.ends, found.end() - 1, "right"):
                start[found.start() : found.end()] = False
                start[[found.start(), found.end()]] = True
        start[texts.starts[texts.ends > texts.starts]] = True
        return np.flatnonzero(start[:-1])

    def numbered(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the pieces of all texts, and how many each text has; ``pieces.learn`` must follow."""
        starts = self.piece_starts(texts)
        return self.pieces.numbers(texts, starts), np.searchsorted(starts, texts.ends) - np.searchsorted(starts, texts.starts)


def ids_of_texts(pieces: PieceIds, numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row and how many each text has, from its pieces."""
    ids, each = pieces.of(numbers)
    sums = np.append(0, np.cumsum(each))
    ends = np.cumsum(counts)
    return ids, sums[ends] - sums[ends - counts]


def id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))


def with_token_ids(docs: DataFrame, result: str = "ids", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Add the token ids of every whole text, as the tokenizer file's own library gives them without special tokens.

    ``tokenizer`` is the path of a byte-level BPE file (see ``tokenizer_text``); its content
    travels with the job.  A null or empty text has no ids.  Other columns and repeated rows
    pass through.
    """
    carried = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))
    column = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = PairMerger(carried.value)
        for batch, group in ((b, g) for b in batches for g in text_groups(b.column(column))):
            if len(merger.pieces.known) > REMEMBERED:
                merger.pieces.forget()
            found = [(rows, *merger.numbered(texts)) for rows, texts in group]
            merger.pieces.learn()
            for rows, numbers, counts in found:
                part = batch.slice(rows.start, rows.stop - rows.start)
                ids = id_lists(*ids_of_texts(merger.pieces, numbers, counts))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, result])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(result, T.ArrayType(T.IntegerType()))]))


def with_decoded_text(docs: DataFrame, result: str = "text", ids: str = "ids", tokenizer: str | None = None) -> DataFrame:
    """Add the text of every row's token ids; added tokens keep their text, unknown ids have none.

    Bytes that are no valid UTF-8 become U+FFFD.  Null ids give an empty text.
    """
    carried = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))
    column = docs.columns.index(ids)

    def decoded(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
        flat = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        counts = np.array(lists.value_lengths().fill_null(0), np.int64)
        sums = np.append(0, np.cumsum(vocabulary.lengths(flat)))
        bounds = sums[np.append(0, np.cumsum(counts))]
        data = vocabulary.joined(flat)
        first = np.append(data, np.uint8(0))[bounds]
        try:
            data.tobytes().decode()
            valid = not ((first & 0xC0) == 0x80).any()
        except UnicodeDecodeError:
            valid = False
        if valid:
            return pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(bounds), pa.py_buffer(data)).cast(pa.string())
        return pa.array([data[a:b].tobytes().decode(errors="replace") for a, b in zip(bounds, bounds[1:])], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(carried.value)
        for batch in batches:
            ends = np.cumsum(np.array(batch.column(column).value_lengths().fill_null(0), np.int64))
            row = 0
            while row < len(batch):
                before = ends[row - 1] if row else 0
                size = max(1, int(np.searchsorted(ends, before + IDS_AT_ONCE, "right")) - row)
                part = batch.slice(row, size)
                yield pa.RecordBatch.from_arrays([*part.columns, decoded(vocabulary, part.column(column))], [*part.schema.names, result])
                row += size

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(result, T.StringType())]))
