"""Where iterative jobs cut their lineage, and where unnamed outputs go.

Iterative work (PageRank rounds, consecutive numbering of a full ranking)
materialises intermediate frames with a reliable ``checkpoint()``, which
survives the loss of an executor, unlike a local checkpoint.  The folder is
the one the cluster names in ``spark.checkpoint.dir``.  Only a local-mode
session without that setting gets a fresh scratch folder, so that tests and
one-machine runs work out of the box; a cluster session without it is an
error, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring one for local runs only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripnet-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
        "(for example on HDFS or object storage) to checkpoint into"
    )


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and return the reloaded frame."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_round(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read back.

    A checkpointed frame keeps what the optimizer has inferred about its
    columns.  Over dozens of rounds of joins that grows without bound, and
    planning takes ever longer; a table starts afresh.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
