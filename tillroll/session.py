"""Session helpers: the shared checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Sales lines that one task sorts or finds duplicates among; well compressed shuffles hide how much memory they take.
TASK_ROWS = 500_000

#: Rows up to which customers, products or invoices are sent to the sales lines instead of shuffling the lines to them.
MEMBER_ROWS = 3_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring it from the session.

    A cluster names a shared folder in ``spark.checkpoint.dir``.  Only a local
    session with no such setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, so a lost executor recomputes nothing upstream."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_lines(df: DataFrame) -> DataFrame:
    """Cut lineage like ``materialize``, for tables with a row per sales line.

    The rows are written as compressed Parquet into the same folder, which takes a fraction
    of a checkpoint's disk, and later readers fetch only the columns they use.  How rows
    were partitioned and sorted is not kept.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tillroll-lines/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise leave the join to the planner."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shuffle_partitions(spark: SparkSession, rows: int = 0) -> int:
    """The session's shuffle partitions, or more where ``rows`` would put over ``TASK_ROWS`` into one of them."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))
