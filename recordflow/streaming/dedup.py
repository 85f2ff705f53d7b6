"""Deduplicate records before indexing, since every ingest run republishes them."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.json_values import to_json_with_nulls
from recordflow.operators.cleaning import with_decade
from recordflow.operators.codec import encode_documents
from recordflow.operators.validation import valid_messages
from recordflow.schemas import RECORD_FIELDS
from recordflow.sources.document_index import DocumentIndex
from recordflow.streaming.micro_batches import start_micro_batches


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, with its `digest`, in the micro-batch where it first appears.

    The state store holds only digests. `dropDuplicates` alone would shuffle every duplicate of a
    row to one task, so each task first deduplicates within its Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    hashed = stream.withColumn(
        "digest", unhex(sha2(to_json_with_nulls(stream.columns), 256))
    )
    return hashed.mapInArrow(deduplicate_batches, hashed.schema).dropDuplicates(
        ["digest"]
    )


def start_dedup_index(
    messages: DataFrame,
    index: DocumentIndex,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Index previously unseen valid records. The checkpoint preserves state across restarts."""

    def append_to_index(records: DataFrame, label: str) -> None:
        index.append(
            encode_documents(with_decade(records), lower(F.hex("digest"))), label
        )

    new_records = deduplicate_stream(valid_messages(messages).select(*RECORD_FIELDS))
    return start_micro_batches(new_records, append_to_index, checkpoint, interval)
