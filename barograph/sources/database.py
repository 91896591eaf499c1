"""JDBC access to the staging table and star schema in a relational database."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from barograph import schemas
from barograph.session import MAX_ROWS_PER_TASK, is_local_mode, materialize
from barograph.sources.chunks import in_chunks

SETTINGS_PREFIX = "spark.barograph.database."

# Spark-to-SQL type mappings. Names need a comparable type, and payloads need an unbounded one.
_STANDARD_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}
_DIALECT_TYPES = {
    "derby": {
        "string": "VARCHAR(32672)",
        "payload": "CLOB",
        "timestamp_ltz": "TIMESTAMP",
    },
    "postgresql": {"string": "TEXT", "payload": "TEXT", "timestamp_ltz": "TIMESTAMPTZ"},
}

_CITY_FOREIGN_KEY = 'FOREIGN KEY ("city_id") REFERENCES warehouse.dim_city ("city_id")'

# Derby has a single transaction log, so more writers would only add contention.
_EMBEDDED_CONNECTIONS = 4

# The standard SQLSTATE for a unique constraint violation.
_DUPLICATE_KEY_SQLSTATE = "23505"
_MAX_ATTEMPTS_PER_CHUNK = 4


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options`` are Spark's JDBC options, such as ``user``.

    Every executor must be able to reach ``url``. ``connections`` caps the parallelism of each read
    or write, and table overwrites use transactions of about ``rows_per_transaction`` rows.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_transaction: int = MAX_ROWS_PER_TASK

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by ``spark.barograph.database.url``, or None if unset.

        Other session settings with the same prefix supply ``connections`` and the JDBC options.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): spark.conf.get(name)
            for name in spark.conf.getAll
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            return None
        url = options.pop("url")
        connections = int(options.pop("connections", cls.connections))
        return cls(spark, url, options, connections)

    @property
    def staging(self) -> DatabaseTable:
        """The staging table."""
        return DatabaseTable(self, "staging", schemas.STAGING, 'UNIQUE ("id")')

    @property
    def cities(self) -> DatabaseTable:
        """The city dimension table."""
        return DatabaseTable(self, "warehouse", schemas.CITIES, self._unique_name)

    @property
    def hourly(self) -> DatabaseTable:
        """The hourly fact table."""
        definition = replace(schemas.HOURLY_HISTORY, name=schemas.HOURLY_FACT.name)
        return DatabaseTable(self, "warehouse", definition, _CITY_FOREIGN_KEY)

    @property
    def daily(self) -> DatabaseTable:
        """The daily fact table."""
        return DatabaseTable(self, "warehouse", schemas.DAILY_FACT, _CITY_FOREIGN_KEY)

    @property
    def product(self) -> str:
        """The database product name, parsed from the JDBC URL."""
        return self.url.split(":")[1]

    def create(self) -> None:
        """Create any missing schemas and tables, including their constraints."""
        with self.connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            metadata = connection.getMetaData()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            for table in (self.staging, self.cities, self.hourly, self.daily):
                schema_name, table_name = normalize_case(
                    table.namespace
                ), normalize_case(table.definition.name)
                if not _has_rows(metadata.getSchemas(None, schema_name)):
                    statement.execute(f"CREATE SCHEMA {table.namespace}")
                if not _has_rows(
                    metadata.getTables(None, schema_name, table_name, None)
                ):
                    statement.execute(table.create_statement())

    @contextmanager
    def connect(self) -> Iterator:
        """Open a raw JDBC connection for statements that Spark's reader and writer don't support."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection

    @property
    def _unique_name(self) -> str | None:
        # Derby ignores trailing spaces in comparisons, so it would reject distinct names as duplicates.
        return None if self.product == "derby" else 'UNIQUE ("city_name")'


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table with the same ``read``, ``append`` and ``replace`` interface as a Parquet table."""

    database: Database
    namespace: str
    definition: schemas.TableDefinition
    constraint: str | None

    @property
    def name(self) -> str:
        """The table's qualified name."""
        return f"{self.namespace}.{self.definition.name}"

    def create_statement(self) -> str:
        """Build the ``CREATE TABLE`` statement."""
        definition = self.definition
        sql_types = _STANDARD_TYPES | _DIALECT_TYPES[self.database.product]
        clauses = []
        for column, spark_type in definition.columns.items():
            sql_type = sql_types["payload" if column == "raw_payload" else spark_type]
            is_required = column in (*definition.key, *definition.required)
            clauses.append(
                f'"{column}" {sql_type}' + (" NOT NULL" if is_required else "")
            )
        clauses.append(
            "PRIMARY KEY ({})".format(", ".join(f'"{name}"' for name in definition.key))
        )
        if self.constraint:
            clauses.append(self.constraint)
        return f"CREATE TABLE {self.name} ({', '.join(clauses)})"

    def id_range(self) -> tuple[int, int]:
        """Return the minimum and maximum ID, selected separately so each is a single index lookup."""
        column = self._id_column
        queries = [
            f'SELECT {agg_func}("{column}") AS bound FROM {self.name}'
            for agg_func in ("MIN", "MAX")
        ]
        bounds = [
            row[0] or 0
            for row in self._load(query=" UNION ALL ".join(queries)).collect()
        ]
        return min(bounds), max(bounds)

    def read(self) -> DataFrame:
        """Read the full table in parallel, partitioned by ID range."""
        min_id, max_id = self.id_range()
        df = self._load(
            dbtable=self.name,
            partitionColumn=self._id_column,
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=self.database.connections,
            customSchema=self.definition.schema,
        )
        return df.select(*self.definition.columns)

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append rows, repartitioning across connections even if already ``arranged`` for file output."""
        self._save(df, "append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, truncating rather than dropping it to preserve its constraints.

        The new rows are fully computed before the table is truncated, then loaded in chunks.
        """
        database = self.database
        df = df.select(*self.definition.columns)
        chunk_size = database.connections * database.rows_per_transaction
        mode = "overwrite"
        for chunk_df in in_chunks(df, self.definition.key, chunk_size):
            self._save_despite_retries(chunk_df, mode)
            mode = "append"
        if mode == "overwrite":
            self._save(df.limit(0), mode)

    @property
    def _id_column(self) -> str:
        return next(iter(self.definition.columns))

    def _load(self, **options: object) -> DataFrame:
        database = self.database
        jdbc_options = {
            "url": database.url,
            "fetchsize": 10_000,
            **database.options,
            **options,
        }
        return database.spark.read.format("jdbc").options(**jdbc_options).load()

    def _save_despite_retries(self, chunk_df: DataFrame, mode: str) -> None:
        """Write a chunk, recovering from duplicate key errors caused by Spark task retries.

        A task lost after committing conflicts with its own rows when rerun, so the write is retried
        with only the missing rows. Real duplicate keys fail every attempt and raise on the last.
        """
        pending_df = chunk_df
        for attempts_left in reversed(range(_MAX_ATTEMPTS_PER_CHUNK)):
            try:
                return self._save(pending_df, mode)
            except Py4JJavaError as error:
                if not (
                    attempts_left and _is_duplicate_key(self.database.spark, error)
                ):
                    raise
            pending_df = materialize(chunk_df.exceptAll(self.read()))
            mode = "append"

    def _save(self, df: DataFrame, mode: str) -> None:
        """Insert in key order, one transaction per task, so a failed task leaves no partial writes."""
        database, key = self.database, self.definition.key
        jdbc_options = {"url": database.url, "batchsize": 10_000, **database.options}
        (
            df.select(*self.definition.columns)
            .repartitionByRange(database.connections, *key)
            .sortWithinPartitions(*key)
            .write.format("jdbc")
            .options(**jdbc_options, dbtable=self.name, truncate="true")
            .mode(mode)
            .save()
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an embedded, in-memory Derby database and drop it on exit.

    For local testing only: it opens no port, so remote executors can't connect to it.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "A cluster needs a database that all its executors can reach"
        )
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", os.devnull
    )
    url = f"jdbc:derby:memory:barograph_{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").create()
    try:
        yield Database(spark, url, connections=_EMBEDDED_CONNECTIONS)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError), Database(spark, f"{url};drop=true").connect():
            pass


def _is_duplicate_key(spark: SparkSession, error: Py4JJavaError) -> bool:
    sql_exception_class = spark._jvm.Class.forName("java.sql.SQLException")
    cause = error.java_exception
    while cause is not None:
        if (
            sql_exception_class.isInstance(cause)
            and cause.getSQLState() == _DUPLICATE_KEY_SQLSTATE
        ):
            return True
        cause = cause.getCause()
    return False


def _has_rows(result_set) -> bool:
    with closing(result_set):
        return result_set.next()
