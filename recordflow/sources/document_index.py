"""Document indexes backed by Elasticsearch or by folders of JSON documents."""

import json
import logging
import re
from base64 import b64encode
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from hashlib import sha256
from typing import Protocol
from urllib.request import Request, urlopen

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    from_json,
    inline,
    sha2,
    substring_index,
)

from recordflow.schemas import DOCUMENT_BODY
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.folders import Folder
from recordflow.sources.literals import literal_rows

BATCH_INDEX = "movies_batch"
STREAM_INDEX = "movies_stream"

# Exceptions raised when reading from a file or service fails.
READ_ERRORS = (PySparkException, Py4JJavaError, OSError)
_TIMEOUT_SECONDS = 30
_NAME_FILE = "name.txt"

_DOCUMENT_SCHEMA = "doc_id string, indexed_at timestamp, body string"
# Lineage columns. Each job populates the ones available to it.
_ORIGIN_SCHEMA = (
    "snapshot_date date, url string, "
    "message_id bigint, log_partition bigint, log_offset bigint, received_at timestamp"
)
_STORED = f"{_DOCUMENT_SCHEMA}, {_ORIGIN_SCHEMA}"

_log = logging.getLogger(__name__)


class DocumentIndex(Protocol):
    def append(self, df: DataFrame, label: str = "") -> None:
        """Append documents. Retrying a load with the same label is idempotent."""

    def count(self) -> int:
        """Return the number of documents."""


class FolderIndex(FolderTable):
    """A folder-backed document index with atomic writes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _STORED)

    def count(self) -> int:
        return self.read().count() if self.exists() else 0


class ElasticsearchIndex:
    """An index that each task bulk-writes to through the `elasticsearch-spark` connector.

    Writes are not transactional. A retry sends the same IDs and overwrites the earlier documents.
    """

    def __init__(self, nodes: str, name: str, options: Mapping[str, str] | None = None):
        self._options = {"es.nodes": nodes, "es.resource": name, **(options or {})}

    def append(self, df: DataFrame, label: str = "") -> None:
        parsed_df = df.select("doc_id", inline(array(from_json("body", DOCUMENT_BODY))))
        id_options = {"es.mapping.id": "doc_id", "es.mapping.exclude": "doc_id"}
        parsed_df.write.format("es").options(**id_options, **self._options).mode(
            "append"
        ).save()

    def count(self) -> int:
        """Call the first node's `_count` API, since the connector would scan every document."""
        options = self._options
        scheme = "https" if options.get("es.net.ssl") == "true" else "http"
        node = options["es.nodes"].split(",")[0]
        request = Request(f"{scheme}://{node}/{options['es.resource']}/_count")
        if user := options.get("es.net.http.auth.user"):
            login = f"{user}:{options.get('es.net.http.auth.pass', '')}"
            request.add_header(
                "Authorization", f"Basic {b64encode(login.encode()).decode()}"
            )
        with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            return json.load(response)["count"]


def count_or_zero(index: DocumentIndex) -> int:
    """Return the document count, or 0 on a read error so that monitoring doesn't fail the job."""
    try:
        return index.count()
    except READ_ERRORS as error:
        _log.warning("Could not count the documents of an index: %s", error)
        return 0


class _NamedIndex(FolderIndex):
    """An index that writes its name to a metadata file on the first commit."""

    def __init__(self, folder: Folder, name: str):
        super().__init__(folder.spark, folder.path)
        self._name = name
        self._name_file = folder / _NAME_FILE

    def _commit(self, version: int, *args) -> None:
        if version == 1:
            self._name_file.write_text(self._name)
        super()._commit(version, *args)


class IndexCatalog:
    """A folder with one `FolderIndex` per name. Names can be arbitrary strings of any length."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)

    def __getitem__(self, name: str) -> FolderIndex:
        return _NamedIndex(self._root / _folder_name(name), name)

    def names(self) -> list[str]:
        files = (
            self._root / folder / _NAME_FILE for folder in self._root.names("index-*")
        )
        return sorted(file.read_text() for file in files if file.exists())

    def load(self, documents: DataFrame) -> None:
        """Append each document to the index in its `index_name`, without shuffling documents."""
        with self.sort_into_files(documents) as get_partition:
            for (name,) in documents.select("index_name").dropna().distinct().collect():
                self[name].append_files(get_partition(name))

    @contextmanager
    def sort_into_files(
        self, documents: DataFrame
    ) -> Iterator[Callable[[str], Folder]]:
        """Stage documents partitioned by `index_name` in one job. Delete leftover files on exit."""
        hashed_df = documents.withColumn("index_name", sha2("index_name", 256))
        staging_folder = (self._root / "unfinished").new_child()

        def get_partition(name: str) -> Folder:
            partition_folder = staging_folder / f"index_name={_digest(name)}"
            partition_folder.create()
            return partition_folder

        try:
            hashed_df.write.partitionBy("index_name").parquet(staging_folder.path)
            yield get_partition
        finally:
            staging_folder.discard()


class IndexSnapshot:
    """A point-in-time view of a set of indexes, read in one scan and rewritten in one job."""

    def __init__(self, catalog: IndexCatalog, names: Iterable[str] | None = None):
        self._catalog = catalog
        self._indexes = {
            n: catalog[n] for n in (catalog.names() if names is None else names)
        }
        self._commits = {name: index.commits() for name, index in self._indexes.items()}

    def has(self, name: str) -> bool:
        return bool(self._commits[name])

    def read(self) -> DataFrame:
        """Return all documents in the snapshot with an `index_name` column."""
        spark = self._catalog.spark
        snapshots = self._commits.items()
        paths = [
            p
            for name, commits in snapshots
            for p in self._indexes[name].folders(commits)
        ]
        if not paths:
            return literal_rows(spark, f"{_STORED}, index_name string")

        # File paths end in <index>/data/<commit>/<file>.
        relative_path = substring_index(col("_metadata.file_path"), "/", -4)
        df = spark.read.schema(_STORED).parquet(*paths)
        df = df.withColumn("folder", substring_index(relative_path, "/", 1))
        # Small enough to broadcast: one row per index, which the driver already holds.
        name_lookup = [(_folder_name(name), name) for name in self._indexes]
        name_lookup = literal_rows(
            spark, "folder string, index_name string", name_lookup
        )
        return df.join(broadcast(name_lookup), "folder").drop("folder")

    def replace(self, documents: DataFrame, names: Iterable[str] | None = None) -> None:
        """Overwrite the named indexes (default: all) with their matching rows from `documents`.

        Each index gets one commit. Documents appended since the snapshot are preserved.
        """
        names = list(self._indexes if names is None else names)
        if not names:
            return
        filtered_df = documents.filter(col("index_name").isin(names))
        with self._catalog.sort_into_files(filtered_df) as get_partition:
            for name in names:
                self._indexes[name].replace_files(
                    get_partition(name), based_on=self._commits[name]
                )


def _folder_name(name: str) -> str:
    slug = re.sub(r"\W", "_", name[:32], flags=re.ASCII)
    return f"index-{slug}-{_digest(name)[:32]}"


def _digest(name: str) -> str:
    return sha256(name.encode()).hexdigest()
