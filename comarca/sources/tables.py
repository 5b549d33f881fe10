"""File-based tables with an explicit schema."""

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comarca.operators.distribution import KeySet, cluster_by, lookup_join
from comarca.runtime import checkpoint
from comarca.sources import filesystem

_SINGLE_PARTITION = ("part", "all")
_DYNAMIC_OVERWRITE_OPTIONS = {"mode": "overwrite", "partitionOverwriteMode": "dynamic"}
# Each directory is matched against every value in a glob, so a long glob costs more than listing the whole table.
MAX_EXPLICIT_PARTITIONS = 200


@dataclasses.dataclass(frozen=True)
class StoredTable:
    """A single-writer table updated through Spark's dynamic partition overwrite.

    Spark commits partitions only after all tasks have succeeded, so a failed write leaves the existing
    rows intact and a write may read the table it overwrites. To get the same guarantee, a table without
    `partition_by` is stored as a single partition. Rows are shuffled by the partition columns before a write;
    disable `clustered` if they are already distributed that way or all belong to one partition. `cluster_depth`
    limits the shuffle key to that many leading partition columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    clustered: bool = True
    cluster_depth: int | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = dataclasses.field(default_factory=dict)

    @property
    def location(self) -> str:
        """The data directory to register in a catalog or pass to external readers."""
        return (
            self.path
            if self.partition_by
            else f"{self.path}/{'='.join(_SINGLE_PARTITION)}"
        )

    def with_columns(self, columns_ddl: str) -> "StoredTable":
        """Return a table over the same files, with additional columns appended to the schema."""
        return dataclasses.replace(
            self, schema=StructType([*self.schema, *StructType.fromDDL(columns_ddl)])
        )

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return filesystem.exists(self.spark, self.path)

    def read(self, scope: KeySet | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist.

        A `scope` prunes the listing and the scan to the partitions of its keys. Those partitions are read in full.
        """

        def load(path_glob: str) -> DataFrame:
            reader = self.spark.read.format(self.file_format).options(
                **self.options, basePath=self.path
            )
            return reader.schema(self.schema).load(path_glob).select(*self.schema.names)

        return self._open(scope, load) or self._no_rows()

    def append(self, df: DataFrame) -> None:
        """Append `df` without modifying existing rows."""
        self._writer(df).mode("append").save(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Fully overwrite every partition that appears in `df`."""
        # An overwrite commits partitions one by one. A new table can append instead, which moves whole top-level dirs.
        self._writer(df).save(
            self.path,
            **(_DYNAMIC_OVERWRITE_OPTIONS if self.exists() else {"mode": "append"}),
        )

    def replace(self, df: DataFrame, scope: KeySet | None = None) -> None:
        """Replace the rows whose key is in `scope` with `df`, or the whole table if no scope is given."""
        stale_files_df = self._open(scope, self._data_files)
        if stale_files_df is None:
            self.replace_partitions(df)
            return
        if scope and not set(scope.keys.columns) <= set(self.partition_by):
            retained_df = lookup_join(
                self.read(scope), scope.keys, scope.keys.columns, "left_anti"
            )
            df = df.select(*self.schema.names).unionByName(retained_df)
        stale_files_df = checkpoint(stale_files_df.select("path"))
        self.replace_partitions(df)
        self._empty_partitions(
            self._open(scope, self._data_files).join(
                stale_files_df, "path", "left_semi"
            )
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partition_by and self.clustered:
            # If many tasks write to one top-level directory, each creates a copy that is merged per entry on commit.
            df = cluster_by(df, *self.partition_by[: self.cluster_depth])
        if self.sort_by:
            df = df.sortWithinPartitions(
                *dict.fromkeys(self.partition_by + self.sort_by)
            )
        cast_exprs = [
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in self.schema
        ]
        return (
            self._partitioned(df, cast_exprs)
            .format(self.file_format)
            .options(**self.options)
        )

    def _partitioned(
        self, df: DataFrame, select_exprs: Sequence[str]
    ) -> DataFrameWriter:
        if self.partition_by:
            return df.selectExpr(*select_exprs).write.partitionBy(*self.partition_by)
        name, value = _SINGLE_PARTITION
        return df.selectExpr(*select_exprs, f"'{value}' AS {name}").write.partitionBy(
            name
        )

    def _no_rows(self) -> DataFrame:
        return (
            self.spark.range(0)
            .selectExpr(
                *(
                    f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
                    for column in self.schema
                )
            )
            .filter("false")
        )

    def _open(
        self, scope: KeySet | None, load: Callable[[str], DataFrame]
    ) -> DataFrame | None:
        """Apply `load` to the partitions in `scope`, or return None if their directories do not exist yet."""
        if not self.exists():
            return None
        pruning_cols = [
            name for name in self.partition_by if scope and name in scope.keys.columns
        ]
        if not pruning_cols:
            return load(self.path)
        leading_col = self.partition_by[0]
        path_glob = self.path
        values = scope.values(leading_col) if leading_col in pruning_cols else None
        # Integers and dates are not escaped in partition paths, so a glob can select their directories.
        if (
            values
            and len(values) <= MAX_EXPLICIT_PARTITIONS
            and isinstance(values[0], int | date)
        ):
            path_glob = f"{self.path}/{leading_col}={{{','.join(map(str, values))}}}"
        if values == [] or not filesystem.glob_exists(self.spark, path_glob):
            return None
        return scope.select(pruning_cols).restrict(load(path_glob))

    def _data_files(self, path_glob: str) -> DataFrame:
        """List the non-empty data files in the partition directories, ignoring anything else under the table path."""
        partition_fields = (self.schema[name] for name in self.partition_by)
        files_df = filesystem.list_files(
            self.spark, path_glob, partition_fields, base=self.path
        )
        partition_regex = "".join(
            f"/{name}=[^/]*" for name in self.partition_by or [_SINGLE_PARTITION[0]]
        )
        return files_df.filter("length > 0").filter(
            F.col("path").rlike(f"{partition_regex}/part-[^/]*$")
        )

    def _empty_partitions(self, files_df: DataFrame) -> None:
        """Truncate the partitions in `files_df` in a single write by overwriting each with a zero-byte file.

        Dynamic overwrite skips partitions that receive no rows, so each gets one row with a single null, which CSV
        writes as zero bytes. Readers skip empty files regardless of format.
        """
        partitions_df = files_df.select(*self.partition_by).distinct()
        writer = self._partitioned(
            partitions_df, [*self.partition_by, "string(NULL) AS nothing"]
        )
        writer.save(self.path, "csv", **_DYNAMIC_OVERWRITE_OPTIONS)
