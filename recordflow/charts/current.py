"""Get the current state of each chart without parsing its full history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from recordflow.operators.extraction import FETCH_ORDER, latest_valid_pages, parse_pages
from recordflow.operators.groups import top_per_group
from recordflow.operators.skew import semi_join
from recordflow.session import rows_per_task
from recordflow.sources.scratch import materialize


def get_current_charts(pages: DataFrame, recent_fetch_limit: int = 4) -> DataFrame:
    """Return the latest valid page for each chart that has one.

    Parsing is several times more expensive than reading, so for large tables the first pass parses
    only the latest `recent_fetch_limit` fetches per chart. The few charts with no valid page among
    those fall back to parsing their full history.
    """
    if pages.count() <= rows_per_task(pages.sparkSession):
        return latest_valid_pages(parse_pages(pages))
    newest_first = [desc(name) for name in FETCH_ORDER]
    fetches = pages.select("url", *FETCH_ORDER)
    recent = materialize(
        top_per_group(fetches, ["url"], newest_first, recent_fetch_limit)
    )
    latest = materialize(_parse_latest_valid_pages(pages, recent.select("page_id")))
    missing_urls = materialize(recent.select("url").subtract(latest.select("url")))
    return (
        latest
        if missing_urls.isEmpty()
        else latest.union(_parse_latest_valid_pages(pages, missing_urls))
    )


def _parse_latest_valid_pages(pages: DataFrame, filter_keys: DataFrame) -> DataFrame:
    return latest_valid_pages(
        parse_pages(semi_join(pages, filter_keys, spread_by=["page_id"]))
    )
