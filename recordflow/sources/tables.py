"""Readers for input tables at `<data_dir>/<name>.parquet`, each a single file or a folder."""

import math

from pyspark.sql import DataFrame, SparkSession

from recordflow.schemas import TABLES
from recordflow.sources.folders import Folder
from recordflow.sources.scratch import new_workspace

# Spark's minimum input split size, regardless of how expensive the data is to process.
_MIN_SPLIT_BYTES = 4 << 20
_MICRO_BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read pages, messages or documents, repartitioning if needed so parsing uses all cores."""
    return _repartition_if_needed(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing files and any that are added later."""
    path = table_path(data_dir, name)
    return _repartition_if_needed(stream_files(spark, path, TABLES[name]), path)


def stream_in_micro_batches(
    spark: SparkSession, data_dir: str, name: str, min_batches: int
) -> DataFrame:
    """Stream a table in at least `min_batches` micro-batches, provided it has enough rows.

    Micro-batches read whole files, so a table with too few files is first repartitioned into a
    scratch copy.
    """
    path = table_path(data_dir, name)
    df = read_table(spark, data_dir, name)
    if _file_count(df) < min_batches:
        path = new_workspace(spark)
        num_partitions = min_batches * spark.sparkContext.defaultParallelism
        df.repartition(num_partitions, df.columns[0]).write.parquet(path)
    num_files = _file_count(spark.read.schema(df.schema).parquet(path))
    min_batches = max(
        min_batches,
        math.ceil(Folder(spark, path).size_in_bytes() / _micro_batch_bytes(spark)),
    )
    reader = spark.readStream.schema(df.schema)
    return reader.option(
        "maxFilesPerTrigger", max(num_files // min_batches, 1)
    ).parquet(path)


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files, processing any backlog in micro-batches sized to the cluster."""
    if Folder(spark, path).is_file():
        # The file source requires a folder or glob, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.option("maxBytesPerTrigger", _micro_batch_bytes(spark)).parquet(path)


def _file_count(df: DataFrame) -> int:
    """Count input files in the JVM, which already holds the file list."""
    return len(df._jdf.inputFiles())


def _micro_batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * _MICRO_BATCH_BYTES_PER_CORE


def _repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition by the first (ID) column, but only if the scan would leave most cores idle."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if Folder(spark, path).holds_at_least(num_cores * _MIN_SPLIT_BYTES / 2):
        return df
    return df.repartition(num_cores, df.columns[0])
