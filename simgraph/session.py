"""Session helpers: the shared working folder and table loading."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the library's plans are designed for.  Adaptive execution picks
# broadcast joins from measured sizes (a side is broadcast only when its
# shuffled size is below the threshold), coalesces small shuffle partitions and
# splits skewed ones, so a hot domain, entry or signature is spread over many
# tasks.  Size spark.sql.shuffle.partitions to about the largest shuffled
# input divided by 256 MB; adaptive execution coalesces what is not needed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Similarity verification costs far more CPU than its input bytes suggest, so
    # small inputs should still spread over every core instead of merging into
    # one partition; large inputs are bounded by the advisory size above.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    It holds checkpoints of iterative jobs and the exports written by the
    ready-made queries.  On a local master with no folder configured a fresh
    temporary folder is used, so tests and notebooks work out of the box; a
    cluster must configure a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set: point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="simgraph-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, with its lineage cut.

    Used for tables that a job reads more than once and for every round of an
    iterative algorithm: a lost executor then recomputes from the last written
    table instead of from the start.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back.

    For wide tables that several reports read: each then reads only its columns.
    """
    folder = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run's exports."""
    return f"{shared_dir(spark).rstrip('/')}/simgraph-exports/{name}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
