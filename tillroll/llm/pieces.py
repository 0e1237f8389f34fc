"""Ids of text pieces: each different piece is encoded once a task, as pieces repeat much more often than texts do."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tillroll.llm.text import SpanHasher, Texts, chunks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pieces that one task remembers; beyond them it starts anew with its next texts.
REMEMBERED = 300_000
#: Bytes of text whose new pieces are encoded together.
TEXT_BYTES = 8 << 20
#: New pieces encoded together.
AT_ONCE = 100_000


def text_groups(column: pa.Array) -> Iterator[list[tuple[slice, Texts]]]:
    """The chunks of a text column, about ``TEXT_BYTES`` at a time."""
    group: list[tuple[slice, Texts]] = []
    size = 0
    for rows, texts in chunks(column):
        group.append((rows, texts))
        size += len(texts.data)
        if size >= TEXT_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def gathered(values: np.ndarray, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The stretches ``values[begin:begin + count]`` in a row."""
    stop = np.cumsum(count)
    total = int(stop[-1]) if len(stop) else 0
    return values[np.arange(total) + np.repeat(begin - stop + count, count)]


class PieceIds:
    """Numbers the pieces of texts and holds the ids of every number.

    ``encode`` maps a list of pieces to all their ids in a row and the count of each.  It
    is called by ``learn``, for the pieces that are new since the last call.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.new: list[bytes] = []
        self.ids = np.zeros(0, np.int32)
        self.begin = self.count = np.zeros(0, np.int64)

    def numbers(self, texts: Texts, starts: np.ndarray) -> np.ndarray:
        """Number of each piece; a piece goes from its start to the next one's."""
        if not len(starts):
            return np.zeros(0, np.int32)
        ends = np.append(starts[1:], len(texts.data))
        _, first, which = np.unique(SpanHasher(texts.data)(starts, ends), return_index=True, return_inverse=True)
        raw, known = texts.data.tobytes(), self.known
        found = np.empty(len(first), np.int32)
        for k, (a, b) in enumerate(zip(starts[first].tolist(), ends[first].tolist())):
            piece = raw[a:b]
            number = known.get(piece)
            if number is None:
                number = known[piece] = len(known)
                self.new.append(piece)
            found[k] = number
        return found[which]

    def learn(self) -> None:
        for at in range(0, len(self.new), AT_ONCE):
            ids, count = self.encode(self.new[at : at + AT_ONCE])
            self.begin = np.append(self.begin, len(self.ids) + np.cumsum(count) - count)
            self.count = np.append(self.count, count)
            self.ids = np.append(self.ids, ids.astype(np.int32))
        self.new = []

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in a row, and how many each piece has."""
        count = self.count[numbers]
        return gathered(self.ids, self.begin[numbers], count), count
