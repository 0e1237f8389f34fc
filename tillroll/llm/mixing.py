"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix by its weight, but no source is repeated more
often than a number of epochs.  What a clamped source leaves over goes to the others
by weight, again and again until no target is above its clamp.  A source's target is
then met by whole repetitions of all its documents and one further repetition of a
seeded selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.frames import free_name, with_text_result
from tillroll.llm.text import SPACED_WORD, Texts, spans
from tillroll.operators.ranking import global_rank
from tillroll.session import broadcast_if_small, materialize

#: A source's documents fall into this many hash buckets; only one of them has to be put in order.
BUCKETS = 4096


def with_size(docs: DataFrame, result: str, text: str = "text") -> DataFrame:
    """Add the number of words between white space in each whole text (null: 0)."""
    import numpy as np
    import pyarrow as pa

    def compute():
        def values(texts: Texts) -> pa.Array:
            starts, _ = spans(SPACED_WORD[texts.data], texts)
            count = np.searchsorted(starts, texts.ends) - np.searchsorted(starts, texts.starts)
            return pa.array(count.astype(np.int64))

        return values

    return with_text_result(docs, text, result, "bigint", compute)


def weighted_sources(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Add ``weight``: the weights in turn, over the sources by code point with null last."""
    ranked = global_rank(sizes, [F.col("source").asc_nulls_last()], name="_place", start=0)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", F.get(turn, (F.col("_place") % len(weights)).cast("int"))).drop("_place")


def with_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight): shares of the total size, clamped."""
    clamp = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, None
    while True:
        full = clamp <= F.col("weight") * F.lit(level)
        count, used, weight = sources.agg(
            F.count(F.when(full, 1)), F.sum(F.when(full, clamp)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not weight or count == clamped:
            break
        level, clamped = (total - (used or 0.0)) / weight, count
    return sources.withColumn("target", F.least(clamp, F.col("weight") * F.lit(level)))


def with_mix(
    docs: DataFrame,
    size: str,
    result: str = "mix",
    doc_id: str = "doc_id",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: float = 3.0,
    seed: int = 7,
) -> DataFrame:
    """Add ``result``: source_size, target, copies (whole repetitions) and taken (words).

    In seeded order, documents of a source get one more repetition until its target is
    met; the last of them is repeated in part, which ``taken`` counts and ``copies``
    rounds.  Null sources form one source.  The same rows and seed give the same mix.
    """
    key = free_name(docs, "_key")
    bucket = free_name(docs, "_bucket")
    plan = free_name(docs, "_plan")
    hashed = F.xxhash64(F.col(doc_id), F.lit(seed))
    keyed = docs.withColumn(key, hashed).withColumn(bucket, F.shiftrightunsigned(F.col(key), 52).cast("int"))

    parts = materialize(
        keyed.groupBy(F.col(source).alias("source"), F.col(bucket).alias("bucket")).agg(F.sum(size).alias("words"))
    )
    sizes = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = with_targets(materialize(weighted_sources(sizes, weights)), max_epochs)
    words = F.round("target").cast("bigint")
    sources = sources.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0))
    sources = sources.withColumn("extra", words - F.col("whole") * F.col("source_size"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    cuts = (
        parts.withColumn("before", before)
        .join(sources, parts["source"].eqNullSafe(sources["source"]))
        .drop(parts["source"])
        .filter((F.col("before") <= F.col("extra")) & (F.col("extra") < F.col("before") + F.col("words")))
        .select("source", "source_size", "target", "whole", F.col("bucket").alias("cut"), (F.col("extra") - F.col("before")).alias("left"))
    )
    empty = sources.filter("source_size = 0").select(
        "source", "source_size", "target", "whole", F.lit(0).alias("cut"), F.lit(0).cast("bigint").alias("left")
    )
    plans = broadcast_if_small(materialize(cuts.unionByName(empty)).select(F.struct("*").alias(plan)))
    planned = keyed.join(plans, F.col(source).eqNullSafe(F.col(plan)["source"]), "left")

    def finished(rows: DataFrame, extra: Column) -> DataFrame:
        whole = F.col(plan)["whole"]
        copies = (whole + F.when((extra > 0) & (2 * extra >= F.col(size)), 1).otherwise(0)).cast("bigint")
        mix = F.struct(
            F.col(plan)["source_size"].alias("source_size"),
            F.col(plan)["target"].alias("target"),
            copies.alias("copies"),
            (whole * F.col(size) + extra).cast("bigint").alias("taken"),
        )
        return rows.withColumn(result, mix).drop(key, bucket, plan)

    at_cut = F.col(bucket) == F.col(plan)["cut"]
    inside = finished(planned.filter(~at_cut), F.when(F.col(bucket) < F.col(plan)["cut"], F.col(size)).otherwise(0))
    order = Window.partitionBy(source).orderBy(key, doc_id, size).rowsBetween(Window.unboundedPreceding, 0)
    running = free_name(planned, "_running")
    edge = planned.filter(at_cut).withColumn(running, F.sum(size).over(order))
    part = F.least(F.col(size), F.greatest(F.lit(0), F.col(plan)["left"] - F.col(running) + F.col(size)))
    return inside.unionByName(finished(edge, part).drop(running))


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents in the mix, each as often as its copies say, with their own columns."""
    size, mix, copy = (free_name(docs, n) for n in ("_size", "_mix", "_copy"))
    mixed = with_mix(with_size(docs, size, text), size, result=mix, **options)
    repeats = F.sequence(F.lit(1), F.col(mix)["copies"])
    return mixed.filter(F.col(mix)["copies"] > 0).withColumn(copy, F.explode(repeats)).select(*docs.columns)
