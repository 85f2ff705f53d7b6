"""Python worker configuration for this package's Arrow UDFs."""

from pyspark.sql import SparkSession

from recordflow.session import set_defaults, add_package_to_worker_path

# Keep batches small because splitting text into words multiplies its memory usage.
_ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
_WORKER_ENV = {
    # Each task runs on a single core.
    "TOKENIZERS_PARALLELISM": "false",
    # Share an allocator so Arrow and NumPy reuse each other's freed memory, lowering peak usage.
    "ARROW_DEFAULT_MEMORY_POOL": "system",
}


def configure_workers(spark: SparkSession) -> None:
    """Apply defaults for unset settings. Call this first: UDFs capture settings when defined."""
    add_package_to_worker_path(spark)
    set_defaults(spark, _ARROW_DEFAULTS)
    for name, value in _WORKER_ENV.items():
        spark.sparkContext.environment.setdefault(name, value)
