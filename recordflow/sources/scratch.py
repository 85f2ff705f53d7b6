"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from recordflow.session import CHECKPOINT_DIR


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="recordflow-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def new_workspace(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/recordflow-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so it can be reused without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def save_scratch_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet so the planner sees its actual size, not an inherited estimate.

    Use this instead of `materialize` for iterative self-joins, where estimates multiply each step.
    """
    spark = df.sparkSession
    path = new_workspace(spark)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
