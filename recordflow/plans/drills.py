"""Recovery drills: fail a batch job at its most critical point to verify recovery on real storage.

The jobs contain no drill-specific logic. Faults are injected by passing in an output that fails.
"""

from contextlib import suppress
from dataclasses import replace
from typing import NoReturn

from pyspark.sql import DataFrame

from recordflow.operators.snapshot_days import snapshot_dates
from recordflow.plans.batch import BatchOutputs, run_dates
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.jdbc_table import JdbcTable


class PlannedStop(RuntimeError):
    """Raised to simulate a crash."""


def stop(*_: object) -> NoReturn:
    raise PlannedStop("Stopped on purpose by a recovery drill")


class _FailOnAppend(FolderTable):
    append = stop


def simulate_failed_refresh(table: FolderTable | JdbcTable, df: DataFrame) -> None:
    """Start overwriting the table, then fail after the write but before the commit."""
    with suppress(PlannedStop):
        table.replace(df, audit=stop)


def run_dates_with_restart(snapshots: DataFrame, root: str) -> BatchOutputs:
    """Process the first half of the dates, fail before storing the next verdict, then restart."""
    spark = snapshots.sparkSession
    dates = snapshot_dates(snapshots)
    midpoint = len(dates) // 2

    outputs = BatchOutputs.in_folder(spark, root)
    run_dates(snapshots, outputs, dates[:midpoint])
    failing_table = _FailOnAppend(spark, outputs.verdicts.path, outputs.verdicts.schema)
    with suppress(PlannedStop):
        run_dates(
            snapshots, replace(outputs, verdicts=failing_table), dates[: midpoint + 1]
        )

    restart_outputs = BatchOutputs.in_folder(spark, root)
    run_dates(snapshots, restart_outputs)
    return restart_outputs
