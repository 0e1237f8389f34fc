"""Documents whose word shingles overlap, joined with signature trees.

A document is the set of its distinct shingles.  Equal sets are joined by their digest.
Different sets that may reach the similarity meet in blocks through min-hash bands, of
which a pair at the threshold shares none with a probability below one in a billion.
Inside a block a signature tree does the join: its nodes hold the combined bitmaps and
the range of sizes of the sets below them, and pairs of nodes that cannot overlap enough
are left out with everything below them.  What remains is compared set by set, exactly.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import with_text_result
from tillroll.llm.graph import connected_components
from tillroll.llm.text import SPACED_WORD, Texts, Words, mixed, ngram_hashes
from tillroll.session import broadcast_if_small, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
#: Least similarity in percent: shared shingles of all shingles of two documents.
LEAST_PERCENT = 80
BANDS, BAND_ROWS = 40, 4
#: Sets that one task of a block compares with each other; larger blocks are split.
TILE_SETS = 4000
FANOUT = 8


def shingle_sets(texts: Texts, n: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words = Words(texts, SPACED_WORD, lower=True)
    grams = ngram_hashes(words.hashes, n)
    out = []
    for first, last in zip(words.first.tolist(), words.last.tolist()):
        if last - first >= n:
            out.append(np.unique(grams[first : last - n + 1]))
        elif last > first:
            out.append(ngram_hashes(words.hashes[first:last], last - first) ^ np.uint64(last - first))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _band_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        least = np.minimum(least, (low[at : at + 4096, None] * factors).min(axis=0))
    rows = least.astype(np.uint64).reshape(BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def with_signature(docs: DataFrame, result: str, text: str = "text") -> DataFrame:
    """Add ``result``: set size, digest of the set and its band keys."""

    def compute():
        factors = np.random.default_rng(17).integers(0, 1 << 31, BANDS * BAND_ROWS, np.int64).astype(np.uint32) * np.uint32(2) + np.uint32(1)

        def values(texts: Texts) -> pa.Array:
            sets = shingle_sets(texts)
            order = [mixed(s + np.uint64(1)) for s in sets]
            digest = [[int(s.sum().view(np.int64)), int(np.bitwise_xor.reduce(o).view(np.int64))] if len(s) else [0, 0] for s, o in zip(sets, order)]
            keys = [_band_keys(s, factors) if len(s) else np.zeros(0, np.int64) for s in sets]
            offsets = np.cumsum([0, *map(len, keys)])
            return pa.StructArray.from_arrays(
                [
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([d[0] for d in digest], pa.int64()),
                    pa.array([d[1] for d in digest], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(keys))),
                ],
                ["n_shingles", "digest1", "digest2", "bands"],
            )

        return values

    return with_text_result(docs, text, result, "struct<n_shingles:bigint,digest1:bigint,digest2:bigint,bands:array<bigint>>", compute)


class Groups:
    """Which sets are already linked, directly or through others."""

    def __init__(self, labels: list[int]):
        first: dict[int, int] = {}
        self.up = [first.setdefault(label, i) for i, label in enumerate(labels)]

    def of(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> None:
        self.up[self.of(j)] = self.of(i)


class Node:
    """A set, or nodes below: combined bitmap, range of sizes, and most shingles that share a bit with others."""

    __slots__ = ("bits", "low", "high", "hidden", "below", "item", "whole")

    def __init__(self, below: list[Node], item: int = -1, bits: int = 0, size: int = 0):
        self.below, self.item, self.whole = below, item, item >= 0
        self.bits, self.low, self.high, self.hidden = bits, size, size, size - bits.bit_count()
        if below:
            self.low, self.high = min(n.low for n in below), max(n.high for n in below)
            self.hidden = max(n.hidden for n in below)
            for n in below:
                self.bits |= n.bits

    def group(self, groups: Groups) -> int:
        """The one group of all sets below, or -1."""
        if self.item >= 0:
            return groups.of(self.item)
        if not self.whole:
            found = {n.group(groups) for n in self.below}
            self.whole = len(found) == 1 and -1 not in found
            if not self.whole:
                return -1
        return self.below[0].group(groups)


def signature_tree(sets: list[np.ndarray], items: list[int]) -> Node:
    """Tree over the sets, alike ones next to each other."""
    width = 256
    while width < 4 * max(len(sets[i]) for i in items) and width < 16384:
        width *= 2
    level = []
    for i in sorted(items, key=lambda i: (sets[i][:2].tolist(), len(sets[i]))):
        mask = np.zeros(width, bool)
        mask[(sets[i] & np.uint64(width - 1)).astype(np.int64)] = True
        level.append(Node([], i, int.from_bytes(np.packbits(mask).tobytes(), "big"), len(sets[i])))
    while len(level) > 1:
        level = [Node(level[k : k + FANOUT]) for k in range(0, len(level), FANOUT)]
    return level[0]


def alike(a: np.ndarray, b: np.ndarray, percent: int = LEAST_PERCENT) -> bool:
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def tree_links(
    sets: list[np.ndarray], groups: Groups, left: list[int], right: list[int] | None = None, percent: int = LEAST_PERCENT
) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect; pairs already connected are not compared.

    With ``right``, pairs have one set of each side; else both are of ``left``.
    """
    tree = signature_tree(sets, left)
    todo = [(tree, tree if right is None else signature_tree(sets, right))]
    links = []
    while todo:
        a, b = todo.pop()
        if a is b and a.item >= 0 or percent * b.low > 100 * a.high or percent * a.low > 100 * b.high:
            continue
        shared = min(a.high, b.high, (a.bits & b.bits).bit_count() + min(a.hidden, b.hidden))
        if shared * (100 + percent) < percent * (a.low + b.low):
            continue
        group = a.group(groups)
        if group >= 0 and group == b.group(groups):
            continue
        if a.item >= 0 and b.item >= 0:
            if alike(sets[a.item], sets[b.item], percent):
                groups.join(a.item, b.item)
                links.append((a.item, b.item))
        elif a is b:
            # Nodes with themselves come off the list first, so groups are large before nodes meet.
            todo += [(x, y) for k, x in enumerate(a.below) for y in a.below[k + 1 :]]
            todo += [(x, x) for x in a.below if x.item < 0]
        elif b.item >= 0 or a.item < 0 and a.high >= b.high:
            todo += [(x, b) for x in a.below]
        else:
            todo += [(a, y) for y in b.below]
    return links


def _links(sets: DataFrame) -> DataFrame:
    """Links (a, b) inside each task; rows are (task, doc, side, label, shingles), side 0 meets 1, and 2 meets itself."""

    def join(table: pa.Table) -> pa.Table:
        docs, side = table["doc"].to_pylist(), table["side"].to_pylist()
        found = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        groups = Groups(table["label"].to_pylist())
        left = [i for i, s in enumerate(side) if s != 1]
        right = [i for i, s in enumerate(side) if s == 1]
        links = tree_links(found, groups, left, right or None) if left and (right or 2 in side) else []
        return pa.table({"a": pa.array([docs[i] for i, _ in links], pa.int64()), "b": pa.array([docs[j] for _, j in links], pa.int64())})

    return sets.groupBy("task").applyInArrow(join, "a bigint, b bigint")


def _with_shingles(docs: DataFrame, doc_id: str, text: str, members: DataFrame) -> DataFrame:
    """(doc, shingles and the columns of ``members``) for the documents in ``members``."""
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text")).join(broadcast_if_small(members), "doc")

    def compute():
        return lambda texts: pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())

    return with_text_result(rows, "text", "shingles", "binary", compute).drop("text")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents link when they share 80 % or more of their distinct five-word shingles,
    A-Z in lower case; a component is named by its smallest document id.  Null, empty
    and wordless texts have no shingles and are alone.  Document ids are integers;
    repeated ids must have equal texts.
    """
    ids = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    signed = materialize(with_signature(ids, "s").select("doc", "s.*"))
    digest = ["n_shingles", "digest1", "digest2"]
    kinds = materialize(signed.filter("n_shingles > 0").groupBy(*digest).agg(F.min("doc").alias("kind"), F.max("doc").alias("last")))
    # Equal sets have equal bands, so the smallest document stands for all of them.
    copied = kinds.filter("kind < last").drop("last")
    same = signed.join(copied, digest).select("doc", "kind")
    later = same.filter("doc <> kind")
    single = signed.join(later, "doc", "left_anti").select("doc", F.explode("bands").alias("band"))
    shared = single.groupBy("band").agg(F.min("doc").alias("a"), F.max("doc").alias("last")).filter("a < last").drop("last")
    blocks = connected_components(single.join(shared, "band").select("a", F.col("doc").alias("b")))

    sizes = blocks.groupBy("component").agg(F.ceil(F.count("*") / TILE_SETS).alias("tiles"))
    members = materialize(
        blocks.join(sizes, "component").select(
            F.col("node").alias("doc"), F.col("component").alias("block"), "tiles", F.pmod(F.xxhash64("node"), "tiles").alias("tile")
        )
    )
    sets = _with_shingles(docs, doc_id, text, members).dropDuplicates(["doc"])
    # A split block compares each tile with itself and the next one.
    near = F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(F.array("tile", F.pmod(F.col("tile") + 1, F.col("tiles"))))
    tasks = sets.withColumn("part", F.explode(near.cast("array<bigint>"))).select(
        F.struct("block", "part", F.lit(0).cast("bigint").alias("other")).alias("task"),
        "doc", F.lit(2).alias("side"), F.col("doc").alias("label"), "shingles",
    )
    links = materialize(_links(tasks))
    if not members.filter("tiles > 1").isEmpty():
        links = links.union(materialize(_links(_rest(sets.filter("tiles > 1"), members, links))))
    linked = same.filter("doc <> kind").select(F.col("doc").alias("a"), F.col("kind").alias("b")).union(links)
    groups = connected_components(linked).withColumnRenamed("node", "doc")
    return signed.join(groups, "doc", "left").select(
        F.col("doc").alias("doc_id"), "n_shingles", F.coalesce("component", "doc").alias("component_id")
    )


def _rest(sets: DataFrame, members: DataFrame, links: DataFrame) -> DataFrame:
    """Tasks for split blocks: sets outside the block's largest group so far, against all of its sets."""
    split = members.filter("tiles > 1")
    groups = connected_components(links).select(F.col("node").alias("doc"), F.col("component").alias("label"))
    labelled = materialize(split.join(groups, "doc", "left").withColumn("label", F.coalesce("label", "doc")))
    counted = labelled.groupBy("block", "label").count()
    largest = counted.groupBy("block").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    counts = counted.join(largest, "block").groupBy("block", "main").agg(
        F.ceil(F.sum(F.when(F.col("label") != F.col("main"), F.col("count")).otherwise(0)) / TILE_SETS).alias("others")
    )
    placed = sets.join(labelled.select("doc", "label"), "doc").join(counts, "block").filter("others > 0")
    other = F.pmod(F.xxhash64("doc", F.lit(1)), F.col("others"))
    every = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("others") - 1))).withColumn("part", F.col("tile")).withColumn("side", F.lit(1))
    apart = placed.filter("label <> main").withColumn("other", other).withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))).withColumn("side", F.lit(0))
    return every.unionByName(apart).select(F.struct("block", "part", "other").alias("task"), "doc", "side", "label", "shingles")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those similar to a document of smaller id, with their own columns."""
    groups = similar_groups(docs, doc_id, text).filter("doc_id <> component_id").select(F.col("doc_id").alias("_later"))
    later = broadcast_if_small(materialize(groups))
    return docs.join(later, docs[doc_id] == later["_later"], "left_anti")
