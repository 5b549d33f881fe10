"""JDBC database access: bulk reads and writes run on the executors, SQL statements on a single driver connection."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from comarca.runtime import is_local

BATCH_SIZE = 5_000
SETTINGS_PREFIX = "spark.comarca.jdbc."

# By default Derby leaves a log file in the working directory and caches only 4 MB of pages.
_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "20000",
}


class Transaction:
    """Runs SQL statements in a single atomic transaction."""

    def __init__(self, connection) -> None:
        self._connection = connection

    def execute(self, sql: str) -> None:
        """Run a statement that returns no rows."""
        with closing(self._connection.createStatement()) as statement:
            statement.execute(sql)

    def integers(self, sql: str) -> list[int]:
        """Return the first column of a small result set as integers. NULL is returned as 0."""
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            return [result_set.getLong(1) for _ in iter(result_set.next, False)]

    def count(self, table: str) -> int:
        """Return the number of rows in a table."""
        # COUNT returns a 32-bit integer in some databases.
        return self.integers(f"SELECT SUM(CAST(1 AS BIGINT)) FROM {table}")[0]

    def schema_names(self) -> list[str]:
        """Return the schema names, in the case the database stores them."""
        return self._names(self._connection.getMetaData().getSchemas(), "TABLE_SCHEM")

    def table_names(self, schema: str) -> list[str]:
        """Return the table names of a schema, in the case the database stores them."""
        return self._names(
            self._connection.getMetaData().getTables(None, schema, "%", None),
            "TABLE_NAME",
        )

    @staticmethod
    def _names(result_set, column: str) -> list[str]:
        with closing(result_set):
            return [result_set.getString(column) for _ in iter(result_set.next, False)]


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `properties` are JDBC connection properties, such as user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database in the setting spark.comarca.jdbc.url, if any. Its sibling settings are its properties."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, settings.pop("url"), settings) if "url" in settings else None

    @property
    def text_type(self) -> str:
        """The SQL type for Unicode text."""
        return "NVARCHAR" if self.url.startswith("jdbc:sqlserver:") else "VARCHAR"

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on error."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def insert(self, df: DataFrame, table: str) -> None:
        """Append rows in batches of BATCH_SIZE. Each task commits independently, so a retry can insert duplicates."""
        writer = df.write.options(
            batchsize=BATCH_SIZE, numPartitions=self.max_connections
        )
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def query(self, sql: str) -> DataFrame:
        """Run a query in the database and return the result as a DataFrame."""
        return (
            self.spark.read.format("jdbc")
            .options(**self.properties, url=self.url, query=sql)
            .load()
        )

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        return java.sql.DriverManager.getConnection(self.url, properties)


@contextmanager
def in_process_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database embedded in the driver JVM, and drop it on exit. No port is opened."""
    if not is_local(spark):
        raise RuntimeError(
            f"Executors cannot reach an in-process database. Set {SETTINGS_PREFIX}url."
        )
    for key, value in _DERBY_SETTINGS.items():
        spark._jvm.java.lang.System.getProperties().putIfAbsent(key, value)
    url = f"jdbc:derby:memory:comarca_{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true")._connect().close()
    try:
        yield Database(spark, url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"{url};drop=true")._connect()
