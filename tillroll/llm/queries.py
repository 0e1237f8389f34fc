"""The operations applied to the tables of a folder, with production parameters.

Every function takes a session and the folder of the Parquet tables and returns one
row per document or page.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import alignment, byte_pairs, decontamination, html, lines, mixing, passages, periods, quality, similarity, tokens, toxicity, warc
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_table


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path in the folder that all executors share."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, base rules and the learned verdict of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    model = quality.fit_quality(docs, read_table(spark, folder, "labels", ["doc_id", "quality"]))
    return quality.with_quality(docs, model, "checked").select("doc_id", "checked.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of near duplicates of every document."""
    return similarity.similar_groups(read_table(spark, folder, "documents", ["doc_id", "text"]))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, read them back, and say where each document lies."""
    path = new_folder(spark, "tokens")
    tokens.write_tokens(read_table(spark, folder, "documents", ["doc_id", "text"]), path)
    return tokens.read_tokens(spark.read.parquet(path))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    found = html.with_main_text(pages, html.fit_on_pages(pages), "text")
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read_table(spark, folder, "documents", ["doc_id", "source", "text"])
    mixed = mixing.with_mix(mixing.with_size(docs, "size").drop("text"), "size")
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target", "mix.taken", "source", "mix.copies")


def learnable(doc_id: Column) -> Column:
    """Three quarters of the documents, by a checksum of their id; labels of the others are held out."""
    return F.crc32(doc_id.cast("string")) % 4 != 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document and the offsets of its toxic spans."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).filter(learnable(F.col("doc_id")))
    scored = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels), "found")
    return scored.select(
        "doc_id",
        (~learnable(F.col("doc_id"))).alias("held_out"),
        "found.score",
        (F.col("found.score") >= toxicity.REJECT_FROM).cast("int").alias("predicted"),
        "found.spans",
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside benchmark passages, and a digest of the items they are from."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = decontamination.with_benchmark_matches(docs, read_table(spark, folder, "benchmark"), "found")
    items = F.array_compact("found.items")
    hit = decontamination.hit_words("found")
    return found.select(
        "doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archive records, read the archives back, and list their records."""
    path = new_folder(spark, "archives")
    warc.to_bundles(read_table(spark, folder, "pages", ["page_id", "url", "html"])).write.parquet(path)
    records = warc.read_bundles(spark.read.parquet(path), with_payload=False)
    return records.select(
        F.col("record_id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat earlier passages, and a digest of those that stay."""
    found = passages.without_repeated_passages(read_table(spark, folder, "documents", ["doc_id", "text"]))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that stand in an earlier one."""
    return lines.without_repeated_lines(read_table(spark, folder, "documents", ["doc_id", "text"]))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Runs of repeated words of every document, its strongest run, and digests of the runs and of the text without them."""
    found = periods.with_periodic_runs(docs.select("doc_id", "text"), "found").select(
        "doc_id", "found.runs", "found.collapsed", periods.strongest_run(F.col("found.runs")).alias("best")
    )
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with merge rules and decode it again; token counts and digests of ids and text."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    encoded = byte_pairs.with_token_ids(docs).select("doc_id", "ids")
    return byte_pairs.with_decoded_text(encoded).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def tokenizer_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and links between the tokens of two tokenizers in every document, and how usual its links are."""
    path = new_folder(spark, "both-ids")
    alignment.write_both_ids(read_table(spark, folder, "documents", ["doc_id", "text"]), path)
    tokens = spark.read.parquet(path)
    groups = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256")
    aligned = alignment.alignments(tokens).select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", groups)
    return aligned.join(alignment.link_scores(tokens, alignment.pair_counts(tokens)), "row").drop("row")
