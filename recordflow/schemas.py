"""Explicit schemas as DDL strings. Jobs never use schema inference for these tables."""

RECORD_FIELDS = ("title", "image", "year", "rating", "vote_count", "plot")
DOCUMENT_FIELDS = (*RECORD_FIELDS, "decade")
FILM_KEY = ("title", "year")
MESSAGE_ORIGIN = ("message_id", "log_partition", "log_offset")

RECORD = (
    "title string, image string, year int, rating double, vote_count int, plot string"
)
# Ratings in topic messages are 32-bit floats.
STREAM_RECORD = (
    "title string, image string, year int, rating float, vote_count int, plot string"
)
DOCUMENT_BODY = f"{RECORD}, decade int"
STREAM_DOCUMENT_BODY = f"{STREAM_RECORD}, decade int"

SNAPSHOT = f"snapshot_date date, {RECORD}"
INDEX_DOCUMENT = "doc_id string, index_name string, indexed_at timestamp, body string"
PAGE = (
    "page_id bigint, url string, run_at timestamp, attempt int, fetched_at timestamp, "
    "http_status int, html string"
)
MESSAGE = (
    "message_id bigint, log_partition bigint, log_offset bigint, producer string, "
    "sent_at timestamp, received_at timestamp, value binary"
)
METRIC_PUSH = (
    "push_id bigint, pushed_at timestamp, job string, instance string, metric string, "
    "type string, help string, value double"
)

TABLES = {
    "chart_pages": PAGE,
    "movies": RECORD,
    "movie_snapshots": SNAPSHOT,
    "movie_messages": MESSAGE,
    "index_docs": INDEX_DOCUMENT,
    "metric_pushes": METRIC_PUSH,
}
