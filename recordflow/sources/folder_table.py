"""A folder-backed table with atomic commits.

Spark writes the rows to a new folder under `data/`. An empty marker file under `commits/` then
commits that folder to the table. Creating one file is atomic on object stores too, so readers
never see a partial write and a failed write changes nothing. A table supports a single writer
plus one concurrent maintenance job (see `based_on` in `replace`).

A stream's commit log is unbounded, so writes must avoid listing the full history. Markers are
grouped into subfolders by commit number and only the latest subfolders are listed. A pointer
file under `labels/` maps each label to its marker.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import dropwhile, islice
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordflow.sources.folders import Folder, OwnFolder
from recordflow.sources.literals import literal_rows

# Write-audit-publish callback: receives the staged rows and raises to abort the commit.
Audit = Callable[[DataFrame], object]

# A base commit supersedes all earlier commits; a delta appends. On equal numbers, base sorts first.
_BASE, _DELTA = "base", "delta"
_MARKERS_PER_FOLDER = 100

_FORMAT_OPTIONS = {"json": {"ignoreNullFields": "false", "mode": "FAILFAST"}}


class ConcurrentRewriteError(RuntimeError):
    """The snapshot being rewritten has been superseded. Nothing was changed; retry the rewrite."""


@dataclass(frozen=True)
class Commit:
    """Commit metadata encoded in a marker's file name. Markers sort in the order they apply."""

    number: int
    kind: str
    folder: str
    label: str = ""

    @classmethod
    def from_marker(cls, marker: str) -> "Commit":
        number, kind, folder, label = marker.split(",")
        return cls(int(number), kind, folder, unquote(label))

    def marker(self) -> str:
        """Return the marker's path relative to `commits/`."""
        outer, inner = divmod(self.number // _MARKERS_PER_FOLDER, _MARKERS_PER_FOLDER)
        name = (
            f"{self.number:012d},{self.kind},{self.folder},{quote(self.label, safe='')}"
        )
        return f"{outer:08d}/{inner:02d}/{name}"


class FolderTable:
    """A table with a declared schema, stored as Parquet, JSON Lines or text."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._format = file_format
        self._options = _FORMAT_OPTIONS.get(file_format, {})
        self._partition_by = list(partition_by)
        self._data = Folder(spark, f"{path}/data")
        self._markers = Folder(spark, f"{path}/commits")
        self._labels = Folder(spark, f"{path}/labels")
        self._written: dict[str, OwnFolder] = {}

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        latest = self.latest_commit()
        return latest.number if latest else 0

    def latest_commit(self) -> Commit | None:
        return next(_iter_commits_newest_first(self._markers), None)

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label has been committed.

        The pointer file is written before the commit marker, so both must exist.
        """
        pointer = self._pointer(label)
        return pointer.exists() and (self._markers / pointer.read_text()).is_file()

    def commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        active_commits = []
        for commit in _iter_commits_newest_first(self._markers):
            active_commits.append(commit)
            if commit.kind == _BASE:
                break
        return active_commits[::-1]

    def folders(self, commits: Sequence[Commit] | None = None) -> list[str]:
        """Return the data folder paths for `commits` (default: the current snapshot)."""
        commits = self.commits() if commits is None else commits
        return [f"{self._data.path}/{commit.folder}" for commit in commits]

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current snapshot or the given commits. A missing table reads as empty."""
        return self._load(self.folders(commits))

    def create_if_absent(self) -> None:
        if not self.exists():
            folder = self._data.new_child()
            folder.create()
            self._commit(1, _BASE, folder)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows. Skip the write if `label` is already committed, so retries are safe."""
        if label and self.has_label(label):
            return
        folder = self._write(df)
        self._commit(self.version() + 1, _DELTA, folder, label)

    def append_files(self, source: Folder) -> None:
        """Append a folder of fully written files in the table's format by moving it into place."""
        folder = self._move_in(source)
        self._commit(self.version() + 1, _DELTA, folder)

    def replace(
        self,
        df: DataFrame,
        audit: Audit | None = None,
        based_on: Sequence[Commit] | None = None,
    ) -> None:
        """Overwrite all rows, or only the `based_on` snapshot while preserving later appends.

        The replaced snapshot is retained for in-flight readers. Older data written by this
        instance is deleted, to bound storage use when a stream repeatedly overwrites the table.
        """
        self._commit_base(self._write(df, audit), based_on)

    def replace_files(
        self, source: Folder, based_on: Sequence[Commit] | None = None
    ) -> None:
        """Like `replace`, but take a folder of fully written files in the table's format."""
        self._commit_base(self._move_in(source), based_on)

    def _move_in(self, source: Folder) -> OwnFolder:
        folder = self._data.new_child()
        source.move_to(folder)
        return folder

    def _commit_base(
        self, folder: OwnFolder, based_on: Sequence[Commit] | None
    ) -> None:
        active_commits = self.commits()
        replaced_commits = active_commits if based_on is None else list(based_on)
        if active_commits[: len(replaced_commits)] != replaced_commits:
            folder.discard()
            raise ConcurrentRewriteError(
                f"Another job has rewritten {self.path} meanwhile"
            )
        expired_folders = set(self._written) - {
            commit.folder for commit in active_commits
        }
        self._commit(
            replaced_commits[-1].number + 1 if replaced_commits else 1, _BASE, folder
        )
        for name in expired_folders:
            self._written.pop(name).discard()

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return literal_rows(self.spark, self.schema)
        reader = (
            self.spark.read.format(self._format)
            .schema(self.schema)
            .options(**self._options)
        )
        # Spark's partition discovery supports only one root path per load.
        dfs = map(reader.load, paths if self._partition_by else [paths])
        return reduce(DataFrame.union, dfs).select(self.schema.names)

    def _write(self, df: DataFrame, audit: Audit | None = None) -> OwnFolder:
        """Cast rows to the declared types and stage them. Missing columns read back as null."""
        folder = self._data.new_child()
        write_schema = StructType(
            [field for field in self.schema if field.name in df.columns]
        )
        writer = df.to(write_schema).write.format(self._format).options(**self._options)
        try:
            writer.partitionBy(self._partition_by).save(folder.path)
            if audit:
                audit(self._load([folder.path]))
        except Exception:
            folder.discard()
            raise
        return folder

    def _commit(
        self, version: int, kind: str, folder: OwnFolder, label: str = ""
    ) -> None:
        marker = Commit(version, kind, folder.name, label).marker()
        if label:
            self._pointer(label).write_text(marker)
        self._markers.create_empty_file(marker)
        self._written[folder.name] = folder

    def _pointer(self, label: str) -> Folder:
        return self._labels / sha256(label.encode()).hexdigest()


def _iter_commits_newest_first(markers: Folder) -> Iterator[Commit]:
    for outer in markers.names("[0-9]*"):
        for inner in (markers / outer).names("[0-9]*"):
            yield from map(
                Commit.from_marker, (markers / outer / inner).names("[0-9]*")
            )


def superseded_paths(root: Folder) -> Iterator[str]:
    """Yield the data and marker paths of superseded commits for all tables at or below `root`.

    Jobs never delete files from earlier runs, so these paths need external cleanup.
    """
    commits = _iter_commits_newest_first(root / "commits")
    for commit in islice(
        dropwhile(lambda commit: commit.kind != _BASE, commits), 1, None
    ):
        if (root / "data" / commit.folder).exists():
            yield f"{root.path}/data/{commit.folder}"
        yield f"{root.path}/commits/{commit.marker()}"
    if not (root / "commits").exists():
        for folder in root.subfolders():
            yield from superseded_paths(folder)


def overwrite_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back."""
    table = FolderTable(df.sparkSession, path, df.schema, partition_by=partition_by)
    table.replace(df)
    return table.read()
