"""Tables that are updated per country, with bucketing to bound the partition count as countries are added.

Each partition costs a file, a rename, a listing and a catalog entry, however few rows it holds. With thousands of
countries that overhead would dominate a job's runtime and memory.
"""

import dataclasses
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from comarca.operators.distribution import KeySet, clustered_full_join
from comarca.runtime import checkpoint
from comarca.sources import filesystem
from comarca.sources.datasets import COUNTRY_COL
from comarca.sources.tables import StoredTable

GROUP = "country_group"
# Bucket assignment of stored rows depends on this value, so it must not change while a bucketed table exists.
NUM_BUCKETS = 16


def with_bucket(df: DataFrame) -> DataFrame:
    """Add the GROUP column: the hash bucket of each row's country."""
    return df.withColumn(
        GROUP, F.expr(f"pmod(xxhash64(bigint({COUNTRY_COL})), {NUM_BUCKETS})")
    )


def _add_bucket_to_scope(scope: KeySet | None) -> KeySet | None:
    needs_bucket = (
        scope and COUNTRY_COL in scope.keys.columns and GROUP not in scope.keys.columns
    )
    return KeySet(with_bucket(scope.keys)) if needs_bucket else scope


class _BucketedTable(StoredTable):
    """A table partitioned by the GROUP bucket column, which is added to input rows and scopes automatically."""

    def read(self, scope: KeySet | None = None) -> DataFrame:
        return super().read(_add_bucket_to_scope(scope))

    def replace(self, df: DataFrame, scope: KeySet | None = None) -> None:
        super().replace(with_bucket(df), _add_bucket_to_scope(scope))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(with_bucket(df))


@dataclasses.dataclass(frozen=True)
class CountryTable(StoredTable):
    """A table whose first `partition_by` column is the country.

    Up to NUM_BUCKETS countries get a partition each. A write that exceeds this limit migrates the table to
    NUM_BUCKETS hash buckets, unless `regroup` is False. Reads and writes have the same semantics in both layouts:
    writing one country never changes another's rows.
    `hidden_columns` declares columns that the files may contain beyond `schema`. They are preserved when rows move.
    """

    regroup: bool = True
    hidden_columns: str = ""

    @property
    def location(self) -> str:
        return self.layout().location

    def layout(self) -> StoredTable:
        """Return the underlying table for the current partition layout."""
        bucketed_table = self._grouped()
        return bucketed_table if bucketed_table.exists() else self._separate()

    def layout_for(self, incoming_keys: KeySet) -> StoredTable:
        """Return the table to write to, first migrating to buckets if `incoming_keys` exceeds the country limit."""
        table = self.layout()
        if (
            GROUP in table.partition_by
            or not self.regroup
            or self._has_room(incoming_keys)
        ):
            return table
        if table.exists():
            self._move_to_groups()
        return self._grouped()

    def read(self, scope: KeySet | None = None) -> DataFrame:
        table = self.layout()
        df = table.read(scope).drop(GROUP)
        scope_cols = [
            name for name in self.partition_by if scope and name in scope.keys.columns
        ]
        return (
            scope.select(scope_cols).restrict(df)
            if COUNTRY_COL in scope_cols and GROUP in table.partition_by
            else df
        )

    def append(self, df: DataFrame) -> None:
        self.layout_for(KeySet(df)).append(df)

    def replace_partitions(self, df: DataFrame) -> None:
        df = checkpoint(df)
        self.replace(df, KeySet(df.select(*self.partition_by).distinct()))

    def replace(self, df: DataFrame, scope: KeySet | None = None) -> None:
        table = self.layout_for(
            scope if scope and COUNTRY_COL in scope.keys.columns else KeySet(df)
        )
        if scope and table.exists():
            table = self._with_hidden(table)
            df = df.withColumns(
                {
                    field.name: F.lit(None).cast(field.dataType)
                    for field in self._hidden()
                }
            )
        table.replace(df, scope)

    def rewrite(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions matching `keys_df` with `transform` of all their rows. It must leave none empty."""
        table = self._with_hidden(self.layout_for(KeySet(keys_df)))
        table.replace_partitions(transform(table.read(KeySet(keys_df)).drop(GROUP)))

    def merge(
        self,
        source_df: DataFrame,
        key_cols: Sequence[str],
        scope: KeySet,
        columns: Mapping[str, Column],
    ) -> None:
        """Upsert `source_df` with a full outer join, applying `columns` to the result. `scope` must cover its rows."""
        table = self._with_hidden(self.layout_for(scope))
        source_df = with_bucket(source_df) if GROUP in table.partition_by else source_df
        joined_df = clustered_full_join(
            table.read(scope), source_df, table.partition_by, key_cols
        )
        dataclasses.replace(table, clustered=False).replace_partitions(
            joined_df.withColumns(columns)
        )

    def _separate(self) -> StoredTable:
        return StoredTable(
            **{
                field.name: getattr(self, field.name)
                for field in dataclasses.fields(StoredTable)
            }
        )

    def _grouped(self, subdir: str = "grouped") -> StoredTable:
        overrides = {
            "path": f"{self.path}/{subdir}",
            "partition_by": (GROUP, *self.partition_by[1:]),
            "sort_by": (COUNTRY_COL, *self.sort_by),
        }
        return _BucketedTable(
            **vars(self._separate().with_columns(f"{GROUP} long")) | overrides
        )

    def _hidden(self) -> list[StructField]:
        hidden_fields = (
            StructType.fromDDL(self.hidden_columns) if self.hidden_columns else ()
        )
        return [field for field in hidden_fields if field.name not in self.schema.names]

    def _with_hidden(self, table: StoredTable) -> StoredTable:
        return dataclasses.replace(
            table, schema=StructType([*table.schema, *self._hidden()])
        )

    def _has_room(self, incoming_keys: KeySet) -> bool:
        if (countries := incoming_keys.values(COUNTRY_COL)) is None:
            return False
        partition_dirs = filesystem.names(self.spark, f"{self.path}/{COUNTRY_COL}=*")
        return (
            len(
                {
                    *partition_dirs,
                    *(f"{COUNTRY_COL}={country}" for country in countries),
                }
            )
            <= NUM_BUCKETS
        )

    def _move_to_groups(self) -> None:
        """Migrate to buckets via a temporary directory that readers ignore, so a single rename switches layouts."""
        source_table, temp_table = map(
            self._with_hidden,
            (self._separate(), self._grouped(f"_grouping-{uuid.uuid4().hex}")),
        )
        stale_partitions_df = checkpoint(
            self._data_files(self.path).select(*self.partition_by)
        )
        temp_table.append(source_table.read())
        filesystem.move(self.spark, temp_table.path, self._grouped().path)
        self._empty_partitions(stale_partitions_df)
