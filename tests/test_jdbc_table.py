"""Tests for JdbcTable using Spark's bundled Derby in embedded mode, so no server is needed."""

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from recordflow.plans.queries import table_full_refresh
from recordflow.schemas import RECORD
from recordflow.sources.jdbc_ranges import balanced_predicates
from recordflow.sources.jdbc_table import JdbcTable
from recordflow.sources.locations import LocationError, read_records
from tests.building import INT_MAX, INT_MIN, day, make_dataframe, record, write_tables
from tests.comparing import assert_same_rows

RECORDS = [
    record(),
    record(),
    record("It's \U0001f3ac", year=INT_MIN, plot="long " * 10_000),
    record("", year=INT_MAX, rating=0.1 + 0.2),
    dict.fromkeys(record()),
]


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory) -> str:
    spark._jvm.System.setProperty(
        "derby.system.home", str(tmp_path_factory.mktemp("derby"))
    )
    return "jdbc:derby:memory:films;create=true"


def test_table_is_created_on_refresh_and_read_in_parallel(spark, url):
    table = JdbcTable(spark, url, "created", connections=3)
    table.replace(make_dataframe(spark, RECORD, []))
    assert table.read().count() == 0
    table.replace(make_dataframe(spark, RECORD, RECORDS))
    assert table.read().dtypes == make_dataframe(spark, RECORD, []).dtypes
    assert table.read().rdd.getNumPartitions() == 3
    assert_same_rows(read_records(spark, f"{url}#created"), RECORDS)


def test_refresh_rolls_back_on_constraint_violation(spark, url):
    table = JdbcTable(spark, url, "guarded")
    table.replace(make_dataframe(spark, RECORD, [record()]))
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().execute('ALTER TABLE guarded ADD CHECK ("year" > 0)')
    connection.close()

    with pytest.raises(Py4JJavaError):
        table.replace(make_dataframe(spark, RECORD, RECORDS))
    assert_same_rows(table.read(), [record()])
    table_names = spark.read.jdbc(
        url, "(SELECT tablename FROM sys.systables) AS names"
    ).collect()
    assert [name for (name,) in table_names if name.startswith("GUARDED")] == [
        "GUARDED"
    ]


def test_aborted_refresh_preserves_existing_rows(spark, url, tmp_path):
    snapshots = [{"snapshot_date": day(1), **row} for row in RECORDS]
    tables = write_tables(tmp_path, movies=[record("Other")], movie_snapshots=snapshots)
    assert_same_rows(table_full_refresh(spark, tables, f"{url}#drilled"), RECORDS)


def test_location_options_control_read_partitioning(spark, url):
    rows = [
        record(year=1994 if n % 3 else None, vote_count=n or None) for n in range(120)
    ]
    JdbcTable(spark, url, "skewed").replace(make_dataframe(spark, RECORD, rows))

    def get_partition_sizes(options: str) -> list[int]:
        return (
            read_records(spark, f"{url}#skewed?{options}").rdd.glom().map(len).collect()
        )

    assert get_partition_sizes("connections=4") == [30] * 4
    assert get_partition_sizes("split_by=year") == [40, 80]
    assert get_partition_sizes('predicates="year" > 0&predicates="year" IS NULL') == [
        80,
        40,
    ]
    with pytest.raises(LocationError, match="no setting splitby"):
        get_partition_sizes("splitby=year")


@pytest.mark.parametrize("count", [1, 8, 16])
def test_ranges_are_balanced_despite_outlier_years_and_hot_key(data_root, count):
    table = f"'{data_root}/sf0.1/movies.parquet'"

    def run_sql(query: str) -> list[tuple]:
        return duckdb.sql(query).fetchall()

    predicates = [
        "true",
        *balanced_predicates(run_sql, table, ['"year"', '"vote_count"'], count),
    ]
    total, *sizes = (
        run_sql(f"SELECT count(*) FROM {table} WHERE {p}")[0][0] for p in predicates
    )
    assert sum(sizes) == total and len(sizes) <= count
    assert max(sizes) <= 2 * total / count
