"""Read and write relational tables over JDBC."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession

from recordflow.schemas import RECORD
from recordflow.sources.folder_table import Audit
from recordflow.sources.jdbc_ranges import balanced_predicates
from recordflow.sources.literals import literal_rows
from recordflow.sources.scratch import materialize

_LOAD_ATTEMPTS = 3


class JdbcTable:
    """A JDBC table that is read and written by up to `connections` parallel tasks.

    `properties` are passed to every connection (user, password, ...). Reads are partitioned into
    ranges of roughly equal row count on the integer columns `split_by`, or by `predicates` if
    given. Each row must match exactly one predicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: str = RECORD,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        split_by: Sequence[str] = ("year", "vote_count"),
        predicates: list[str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.schema = schema
        self._properties = {
            "fetchsize": "10000",
            "batchsize": "10000",
            **(properties or {}),
        }
        self._connections = connections
        self._split_by = split_by
        self._predicates = predicates

    def read(self) -> DataFrame:
        return self._read(self.name)

    def create_if_absent(self) -> None:
        empty_df = literal_rows(self.spark, self.schema)
        empty_df.write.jdbc(self.url, self.name, "ignore", self._properties)

    def replace(self, df: DataFrame, audit: Audit | None = None) -> None:
        """Overwrite all rows in one transaction, creating the table if it does not exist.

        Tasks can't share a transaction, so they load a staging table that the database then
        copies to the target. `audit` receives the staged rows and can raise to abort the overwrite.
        """
        empty_df = literal_rows(self.spark, self.schema)
        staging_table = f"{self.name}_{uuid4().hex[:12]}"
        self.create_if_absent()
        empty_df.write.jdbc(self.url, staging_table, "error", self._properties)
        try:
            self._fill(staging_table, materialize(df.to(empty_df.schema)))
            if audit:
                audit(self._read(staging_table))
            columns = ", ".join(map(self._quoted, empty_df.columns))
            self._in_one_transaction(
                f"DELETE FROM {self.name}",
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}",
            )
        finally:
            self._in_one_transaction(f"DROP TABLE {staging_table}")

    def _read(self, table: str) -> DataFrame:
        columns = list(map(self._quoted, self._split_by))
        predicates = self._predicates or balanced_predicates(
            self._ask, table, columns, self._connections
        )
        reader = self.spark.read.option("customSchema", self.schema)
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=self._properties
        )

    def _fill(self, table: str, df: DataFrame) -> None:
        """Load the staging table, retrying on a row count mismatch.

        A task lost just after committing is rerun and writes duplicates, which the count detects.
        """
        expected_count = df.count()
        writer = df.write.option("numPartitions", self._connections)
        for _ in range(_LOAD_ATTEMPTS):
            writer.jdbc(self.url, table, "append", self._properties)
            if (
                self._ask(f"SELECT COUNT(*) AS loaded FROM {table}")[0][0]
                == expected_count
            ):
                return
            self._in_one_transaction(f"DELETE FROM {table}")
        raise RuntimeError(
            f"{table} held the wrong number of rows after {_LOAD_ATTEMPTS} loads"
        )

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def _ask(self, query: str) -> list[Row]:
        """Push a query down to the database and collect its small result set."""
        reader = self.spark.read.format("jdbc").options(**self._properties)
        return reader.load(url=self.url, query=query).collect()

    def _in_one_transaction(self, *sql_statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    for sql in sql_statements:
                        statement.executeUpdate(sql)
            except Exception:
                connection.rollback()
                raise
            connection.commit()
