"""Builders for test input rows. All films, pages and messages are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordflow.schemas import TABLES

START = datetime(2025, 3, 24, tzinfo=UTC)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def day(offset: int) -> date:
    return START.date() + timedelta(days=offset)


def record(title: str | None = "Harbour Lights", **fields) -> dict:
    """Build a record whose defaults pass every validation rule, with `fields` as overrides."""
    defaults = {
        "title": title,
        "image": "https://posters.example/harbour.jpg",
        "year": 1994,
        "rating": 7.5,
        "vote_count": 100,
        "plot": "A pilot returns to the harbour.",
    }
    return defaults | fields


def entry(title: str | None = "Harbour Lights", **fields) -> dict:
    """Build a record in the nested format used by chart pages."""
    values = record(title, **fields)
    summary = {"aggregateRating": values["rating"], "voteCount": values["vote_count"]}
    node = {
        "titleText": {"text": values["title"]},
        "primaryImage": {"url": values["image"]},
        "releaseYear": {"year": values["year"]},
        "ratingsSummary": summary,
        "plot": {"plotText": {"plainText": values["plot"]}},
    }
    return {"node": node}


def data_block(entries) -> str:
    return json.dumps(
        {"props": {"pageProps": {"pageData": {"chartTitles": {"edges": entries}}}}}
    )


def html_around(block: str) -> str:
    return f'<html><body><script id="__NEXT_DATA__">{block}</script></body></html>'


def page(page_id: int, entries=(), minutes: float | None = None, **fields) -> dict:
    """Build a fetched page row. By default, page n is fetched 30 * n minutes after `START`."""
    timestamp = at(30 * page_id if minutes is None else minutes)
    metadata = {
        "page_id": page_id,
        "url": "chart-a",
        "run_at": timestamp,
        "attempt": 1,
        "fetched_at": timestamp,
    }
    return (
        metadata
        | {"http_status": 200, "html": html_around(data_block(list(entries)))}
        | fields
    )


def message(
    message_id: int, value: dict | str | bytes | None, minutes=None, **fields
) -> dict:
    """Build a message row. By default, message n is sent n minutes after `START`."""
    if isinstance(value, dict):
        value = json.dumps(value)
    timestamp = at(message_id if minutes is None else minutes)
    return {
        "message_id": message_id,
        "log_partition": 0,
        "log_offset": message_id,
        "producer": "scraper-1",
        "sent_at": timestamp,
        "received_at": timestamp,
        "value": value.encode() if isinstance(value, str) else value,
    } | fields


def document(
    doc_id: str, body: dict | str, index_name="movies_stream", minutes: float = 0
) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "doc_id": doc_id,
        "index_name": index_name,
        "indexed_at": at(minutes),
        "body": text,
    }


def push(push_id: int, metric: str, value: float, minutes=None, **fields) -> dict:
    return {
        "push_id": push_id,
        "pushed_at": at(push_id if minutes is None else minutes),
        "job": "spark_stream_job",
        "instance": "site-1",
        "metric": metric,
        "type": "counter",
        "help": "Rows so far",
        "value": float(value),
    } | fields


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def add_file(folder: Path, schema: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file of `rows` to a streaming source folder."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / "_unfinished"
    pq.write_table(_to_arrow_table(schema, rows), temp_path)
    temp_path.rename(folder / f"part-{len(list(folder.iterdir()))}.parquet")


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    web_pages = _to_arrow_table(
        "page_id bigint, url string, html string", rows_by_table.get("pages", ())
    )
    pq.write_table(web_pages, folder / "pages.parquet")
    return str(folder)


def _to_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))
