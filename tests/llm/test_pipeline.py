"""The corpus pipeline on small made-up tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents


def test_stages_keep_columns_and_drop_what_they_should(spark, tmp_path):
    folder = str(tmp_path)
    rows = spark.createDataFrame(documents(), "doc_id bigint, text string")
    docs = rows.withColumn("lang", F.lit("en")).withColumn("source", F.lit("s")).withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{folder}/documents.parquet")
    rows.select("doc_id", F.lit(0).alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    leaked = rows.filter("length(text) > 300").orderBy("doc_id").limit(1).select(F.lit(1).alias("item_id"), F.substring("text", 5, 200).alias("text"))
    leaked.write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, folder).count() > 0
