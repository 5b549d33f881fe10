"""Idempotent sinks that apply each micro-batch exactly once, even if Spark redelivers it.

These streams have no watermark: late rows can arrive for any key, so a state store would grow into a second copy of
the table. The table itself holds the state instead, which ties it to one streaming query and its checkpoint.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.operators.distribution import KeySet
from comarca.plans.lake import Lake
from comarca.runtime import checkpoint
from comarca.sources.tables import StoredTable

BATCH_ID_COL = "batch_id"
_MERGE_EXPRESSIONS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
}


def store_once(table: StoredTable, rows: DataFrame, units: KeySet) -> None:
    """Write the rows for the keys in `units` (e.g. source files): append if all keys are new, otherwise replace."""
    if units.restrict(table.read(units)).isEmpty():
        table.append(rows)
    else:
        table.replace(rows, units)


class BatchPartitionedTable:
    """A table partitioned by `partition_by` and then by batch ID. A retried batch overwrites its own partitions."""

    def __init__(
        self, lake: Lake, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> None:
        table_options = {
            "partition_by": (*partition_by, BATCH_ID_COL),
            "clustered": bool(partition_by),
        }
        self.table = lake.table(name, f"{schema}, {BATCH_ID_COL} long", **table_options)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partitions."""
        self.table.replace_partitions(rows.withColumn(BATCH_ID_COL, F.lit(batch_id)))

    def read(self, scope: KeySet | None = None, before: int | None = None) -> DataFrame:
        """Read the table, optionally limited to the partitions in `scope` and to batch IDs less than `before`."""
        rows = self.table.read(scope)
        return (
            rows if before is None else rows.filter(F.col(BATCH_ID_COL) < before)
        ).drop(BATCH_ID_COL)


class RunningAggregateTable:
    """A table of running aggregates with one row per key. `measures` maps each column to 'sum' or 'max'."""

    def __init__(
        self,
        lake: Lake,
        name: str,
        key_schema: str,
        measures: Mapping[str, str],
        partition_by: Sequence[str],
    ) -> None:
        columns_ddl = "".join(
            f", {measure} long" for measure in (*measures, BATCH_ID_COL)
        )
        self.table = lake.table(
            name, key_schema + columns_ddl, partition_by=tuple(partition_by)
        )
        self.measures = measures
        self.key = [
            name
            for name in self.table.schema.names
            if name not in (*measures, BATCH_ID_COL)
        ]

    def add(self, totals_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's totals (one row per key), skipping stored rows that this batch has already updated."""
        increments_df = checkpoint(
            totals_df.select(*self.key, F.struct(*self.measures).alias("increment"))
        )
        needs_update = F.isnotnull("increment") & F.coalesce(
            F.col(BATCH_ID_COL) < batch_id, F.lit(True)
        )
        update_exprs = {
            name: F.expr(_MERGE_EXPRESSIONS[agg].format(name, f"increment.{name}"))
            for name, agg in self.measures.items()
        }
        update_exprs[BATCH_ID_COL] = F.lit(batch_id)
        joined_df = self.table.read(
            KeySet(increments_df.select(*self.table.partition_by))
        ).join(increments_df, self.key, "full")
        self.table.replace_partitions(
            joined_df.withColumns(
                {
                    name: F.when(needs_update, expr).otherwise(F.col(name))
                    for name, expr in update_exprs.items()
                }
            )
        )

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        return self.table.read().drop(BATCH_ID_COL)
