"""The data lake directory that holds all job output."""

import hashlib
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from comarca.operators.distribution import KeySet
from comarca.runtime import new_folder
from comarca.sources.country_tables import CountryTable
from comarca.sources.tables import StoredTable


class Lake:
    """Root directory for landed files, quarantine, staging, warehouse, reports and the run log.

    `root` defaults to a new directory under spark.checkpoint.dir. `namespace` is the catalog database
    in which the warehouse tables are registered; by default it is derived from the root.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, namespace: str | None = None
    ) -> None:
        self.spark = spark
        self.root = (root or new_folder(spark)).rstrip("/")
        self.namespace = (
            namespace
            or f"comarca_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        )

    def path(self, name: str) -> str:
        """Return the path of `name` under the lake root."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: StructType | str, **table_options: Any
    ) -> StoredTable:
        """Return the table stored in the directory `name`. `table_options` are passed to `StoredTable`."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return StoredTable(self.spark, self.path(name), struct_type, **table_options)

    def country_table(
        self,
        name: str,
        schema: StructType | str,
        regroup: bool = True,
        **table_options: Any,
    ) -> StoredTable:
        """Like `table`, but partitioned tables are partitioned by country first, with many countries per directory."""
        table = self.table(name, schema, **table_options)
        return (
            CountryTable(**vars(table), regroup=regroup)
            if table.partition_by
            else table
        )

    def publish(
        self, report_name: str, rows: DataFrame, scope: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite a report, or only its rows matching the keys in `scope`, and read the table back."""
        table = self.table(f"reports/{report_name}", rows.schema)
        table.replace(rows, scope and KeySet(scope))
        return table.read()
