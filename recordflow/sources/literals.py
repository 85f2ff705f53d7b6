"""Build small DataFrames from driver-side values, such as settings and totals."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_rows(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame with `rows` embedded in the plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
