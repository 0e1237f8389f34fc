"""Connected components of a graph that is a DataFrame of edges."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Edges that a task holds at once when it shortens its own edges; fewer edges are connected in one task.
EDGES_AT_ONCE = 250_000


def _stars(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    """Edges from the smallest node of each component of ``edges`` to its other nodes."""
    up: dict[int, int] = {}

    def top(n: int) -> int:
        while (above := up.setdefault(n, n)) != n:
            up[n] = up.setdefault(above, above)
            n = up[n]
        return n

    for a, b in edges:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    others = [n for n, above in up.items() if n != above]
    return pa.RecordBatch.from_arrays([pa.array([top(n) for n in others], pa.int64()), pa.array(others, pa.int64())], ["a", "b"])


def _shortened(edges: DataFrame) -> DataFrame:
    """Edges that connect the same nodes; those that meet in a task become stars."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int]] = []
        for batch in batches:
            held += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            if len(held) >= EDGES_AT_ONCE:
                yield _stars(held)
                held = []
        yield _stars(held)

    return edges.mapInArrow(run, "a bigint, b bigint")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Tasks first connect what their own edges connect.  Each round then points every node
    to its smallest neighbour, follows the pointers to their ends by doubling, and drops
    the edges inside what has met.  At least half of the nodes that still have edges go in
    a round.  As soon as the edges that are left fit into one task, it connects them all.
    """
    labels = None
    edges = materialize(_shortened(edges.select("a", "b").filter("a <> b").distinct()))
    while edges.count() >= EDGES_AT_ONCE:
        both = edges.union(edges.select("b", "a"))
        jump = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("top")).select("node", F.least("node", "top").alias("top"))
        while True:
            further = jump.select(F.col("node").alias("top"), F.col("top").alias("end"))
            longer = materialize(jump.join(further, "top").select("node", F.col("end").alias("top"), (F.col("end") < F.col("top")).alias("moved")))
            jump = longer.drop("moved")
            if longer.filter("moved").isEmpty():
                break
        labels = _followed(labels, jump)
        met = edges.join(jump.toDF("a", "a2"), "a").join(jump.toDF("b", "b2"), "b").filter("a2 <> b2")
        edges = materialize(_shortened(met.select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct()))
    stars = _shortened(edges.coalesce(1))
    return _followed(labels, stars.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("top")).distinct())


def _followed(labels: DataFrame | None, jump: DataFrame) -> DataFrame:
    """The components ``labels`` after each went where ``jump`` (node, top) takes it."""
    if labels is None:
        return materialize(jump.withColumnRenamed("top", "component"))
    moved = labels.join(jump.withColumnRenamed("node", "component"), "component", "left")
    return materialize(moved.select("node", F.coalesce("top", "component").alias("component")))
