"""Report ingest failures and recover partial data from failed pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    posexplode,
    when,
)

from recordflow.functions.times import HALF_HOUR, period_index, utc_day
from recordflow.operators.extraction import FIELD_PATHS, is_faulty, is_good


def extract_entries_lenient(parsed_pages: DataFrame) -> DataFrame:
    """Extract all entries from pages that have an entry list, using null for unparseable fields."""
    pairs = posexplode(arrays_zip("entries", "faults")).alias("index", "pair")
    return parsed_pages.select("page_id", pairs).select(
        "page_id",
        (col("index") + 1).alias("position"),
        "pair.entries.*",
        is_faulty(col("pair.faults")).alias("faulty"),
    )


def count_errors_by_day(parsed_pages: DataFrame) -> DataFrame:
    """Count affected entries and pages by day, field and error type to detect layout changes."""
    entries = parsed_pages.filter(col("faulty_entries") > 0).select(
        "page_id", utc_day("fetched_at").alias("day"), inline("faults")
    )
    errors = entries.unpivot(["page_id", "day"], list(FIELD_PATHS), "field", "fault")
    return (
        errors.filter(col("fault").isNotNull())
        .groupBy("day", "field", "fault")
        .agg(
            count("*").alias("entries"),
            count_distinct("page_id").alias("pages"),
            F.min("page_id").alias("first_page_id"),
        )
    )


def summarize_run_health(parsed_pages: DataFrame) -> DataFrame:
    """Count each chart's successful, recovered-on-retry, failed and missed half-hourly runs."""
    runs = parsed_pages.groupBy(
        "url", period_index("run_at", HALF_HOUR).alias("slot")
    ).agg(
        count("*").alias("fetches"),
        F.min(when(is_good(), col("attempt"))).alias("first_good_attempt"),
        F.max(when(is_good(), col("fetched_at"))).alias("last_good_at"),
    )
    first_good_attempt = col("first_good_attempt")
    return runs.groupBy("url").agg(
        F.sum("fetches").alias("fetches"),
        count("*").alias("runs"),
        count(first_good_attempt).alias("good_runs"),
        count_if(first_good_attempt > 1).alias("rescued_runs"),
        count_if(first_good_attempt.isNull()).alias("failed_runs"),
        (F.max("slot") - F.min("slot") + 1 - count("*")).alias("missed_runs"),
        F.max("last_good_at").alias("last_good_at"),
    )
