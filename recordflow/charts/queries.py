"""Chart report queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recordflow.charts.consensus import compute_consensus_scores
from recordflow.charts.current import get_current_charts
from recordflow.charts.failures import (
    count_errors_by_day,
    summarize_run_health,
    extract_entries_lenient,
)
from recordflow.charts.movement import (
    CHANGE_KEY,
    build_change_messages,
    find_stale_periods,
    compute_rank_changes,
    find_chart_streaks,
)
from recordflow.operators.codec import decode_keyed_records
from recordflow.operators.extraction import good_pages, parse_pages
from recordflow.plans.ingest import failed_pages, page_quarantine_table
from recordflow.sources.scratch import new_workspace
from recordflow.sources.tables import read_for_parsing
from recordflow.sources.topics import FolderTopic


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine chart pages and other web pages that fail ingestion, and return the reasons.

    The reason identifies the first failing step: 'no_html', 'no_block', 'bad_json', 'no_list' or
    'faulty_entries'. The quarantine table also stores the HTML.
    """
    chart_pages, other_pages = (
        read_for_parsing(spark, data_dir, name).withColumn("origin", lit(name))
        for name in ("chart_pages", "pages")
    )
    pages = chart_pages.unionByName(other_pages, allowMissingColumns=True)
    quarantine = page_quarantine_table(spark, new_workspace(spark))
    quarantine.append(failed_pages(parse_pages(pages)))
    return quarantine.read().select(
        "origin", "page_id", "url", "reason", "faulty_entries"
    )


def page_entries_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recoverable chart entries, including those from pages that fail ingestion.

    One row per entry, with null for unparseable fields. `faulty` flags entries that would cause
    their page to be rejected.
    """
    return extract_entries_lenient(_load_parsed_pages(spark, data_dir))


def page_entry_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extraction errors by day, field and error type.

    The error type is 'missing_object' for a missing object on the field's path, or 'missing_value'
    or 'bad_value' for a numeric field. A spike indicates that the site's layout has changed.
    """
    return count_errors_by_day(_load_parsed_pages(spark, data_dir))


def scrape_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reliability of each chart's half-hourly ingest.

    A run consists of a chart's fetches for one half-hour slot. It counts as rescued if only the
    retry succeeded, and as missed if a slot between the chart's first and last run has no fetches.
    """
    return summarize_run_health(_load_parsed_pages(spark, data_dir))


def publish_changed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid page's new or changed records to a topic and read them back.

    One row per message, with its source page. Records that only changed position or left the chart
    are not published.
    """
    topic = FolderTopic(spark, new_workspace(spark))
    topic.publish(
        build_change_messages(good_pages(_load_parsed_pages(spark, data_dir)))
    )
    return decode_keyed_records(topic.read(), CHANGE_KEY)


def chart_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films that entered, left, rose or fell between consecutive valid fetches.

    One row per page and film whose position changed since the previous page. The old or new
    position is null if the film is absent from the corresponding page.
    """
    return compute_rank_changes(good_pages(_load_parsed_pages(spark, data_dir)))


def chart_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's streaks on a chart, with their length and best position.

    A streak ends only when a valid page omits the film; failed and missed fetches are ignored.
    Streaks are numbered per chart and film.
    """
    return find_chart_streaks(good_pages(_load_parsed_pages(spark, data_dir)))


def frozen_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least an hour in which a chart was unchanged across fetches."""
    return find_stale_periods(good_pages(_load_parsed_pages(spark, data_dir)))


def chart_consensus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a consensus score for each film across all current charts.

    Scores average 0.5. Outranking a strong adjacent film counts for more than outranking a weak
    one, so films are comparable even if they never appear on the same chart.
    """
    return compute_consensus_scores(
        get_current_charts(read_for_parsing(spark, data_dir, "chart_pages"))
    )


def _load_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pages(read_for_parsing(spark, data_dir, "chart_pages"))
