"""SparkSession utilities: recommended defaults, library settings and concurrent job execution."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
ROWS_PER_TASK = "spark.recordflow.rowsPerTask"
BROADCAST_BYTES = "spark.recordflow.broadcastBytes"

# These can only be set at session startup.
_STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Cluster and command-line configuration take precedence over these defaults.
_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A page can be several megabytes, and a task holds an entire batch of rows in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Jobs and streams use the same expressions, so let them share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}

_LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Without its native library, Hadoop spawns a process for each checksum file and each rename.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")


def new_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session, leaving the master and resources to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, _SESSION_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults to unset config keys and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def local_session(
    scratch_dir: str, cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local development session, checkpointing under `scratch_dir` by default."""
    local_settings = {
        **_LOCAL_SETTINGS,
        "spark.sql.warehouse.dir": f"{scratch_dir}/tables",
        **(settings or {}),
    }
    spark = new_session(
        "recordflow", {"spark.master": f"local[{cores}]", **local_settings}
    )
    if spark.conf.get(CHECKPOINT_DIR, None) is None:
        spark.sparkContext.setCheckpointDir(f"{scratch_dir}/shared")
    return spark


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this checkout to the Python workers' PYTHONPATH so they can import the package.

    Remote executors still need the package installed or shipped with `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def connector_options(spark: SparkSession, connector: str) -> dict[str, str]:
    """Read options from `spark.recordflow.<connector>.*`, keeping secrets off the command line."""
    prefix = f"spark.recordflow.{connector}."
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all, then raise the first failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a column expression builder per SparkContext.

    Building a large expression takes hundreds of JVM calls, which adds up across micro-batches.
    """

    @lru_cache
    def build_cached(_context: SparkContext, *args: object) -> T:
        return build(*args)

    @wraps(build)
    def wrapper(*args: object) -> T:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
