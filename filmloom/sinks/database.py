"""JDBC sink for SQL database tables.

Spark commits each partition independently, so a task retried after its commit writes duplicate
rows. Writes are therefore validated by row count and retried on a mismatch. Appends go through a
staging table, with one transaction per index range.
"""

import hashlib
import logging
import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from filmloom.session import is_local
from filmloom.sinks.batches import BATCH_ROWS
from filmloom.sinks.ledger import InputChangedError, fingerprint
from filmloom.sinks.tables import TableExistsError
from filmloom.workspace import new_folder, shared_folder, stage

log = logging.getLogger(__name__)

URL_SETTING = "spark.filmloom.jdbc.url"
USER_SETTING = "spark.filmloom.jdbc.user"
PASSWORD_SETTING = "spark.filmloom.jdbc.password"
CONNECTIONS_SETTING = "spark.filmloom.jdbc.connections"
PASSWORD_ENV_VAR = "FILMLOOM_JDBC_PASSWORD"

DEFAULT_CONNECTIONS = 16
MAX_WRITE_ATTEMPTS = 3
LEDGER_TABLE = "filmloom_ranges"


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON strings, which any database can store."""
    nested_fields = (
        c for c in df.schema if isinstance(c.dataType, ArrayType | MapType | StructType)
    )
    return df.withColumns(
        {column.name: to_json(column.name) for column in nested_fields}
    )


@dataclass(frozen=True)
class Database:
    """A JDBC database client with credentials, a connection limit and a batch size."""

    spark: SparkSession
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    rows_per_request: int = 10_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Build a client from the Spark config. Local sessions default to an embedded database."""
        url = spark.conf.get(URL_SETTING, None)
        connections = int(spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)))
        if url is None:
            return cls.embedded(spark, connections)
        password = spark.conf.get(PASSWORD_SETTING, None) or os.environ.get(
            PASSWORD_ENV_VAR
        )
        return cls(
            spark, url, spark.conf.get(USER_SETTING, None), password, connections
        )

    @classmethod
    def embedded(
        cls, spark: SparkSession, connections: int = DEFAULT_CONNECTIONS
    ) -> "Database":
        """Create an embedded Derby database. It runs in-process, so it only works in local mode."""
        if not is_local(spark):
            raise ValueError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        log_file = f"{unquote(urlparse(shared_folder(spark)).path)}/derby.log"
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", log_file
        )
        db_dir = unquote(urlparse(new_folder(spark, "database")).path)
        return cls(spark, f"jdbc:derby:{db_dir};create=true", connections=connections)

    def create(self, table: str, df: DataFrame) -> int:
        """Create a table and return its row count. Raise `TableExistsError` if it exists."""
        if self.has_table(table):
            raise TableExistsError(table)
        return self.replace(table, df)

    def replace(self, table: str, df: DataFrame) -> int:
        """Drop and recreate a table with the schema and rows of `df`. Return the row count.

        `df` is evaluated at least twice, so stage or cache it if it is expensive to compute.
        """
        df = serialize_nested_columns(df)
        expected_count = df.count()
        column_types = ", ".join(
            f"`{name}` {data_type}" for name, data_type in df.dtypes
        )
        writer = df.write.format("jdbc").options(
            **self._options(table),
            createTableColumnTypes=column_types,
            numPartitions=self.connections,
        )
        for _ in range(MAX_WRITE_ATTEMPTS):
            writer.save(mode="overwrite")
            (row_count,) = self._numbers(f"SELECT COUNT(*) FROM {table}")
            if row_count == expected_count:
                return row_count
            log.warning(
                "%s holds %d rows instead of %d; writing it again",
                table,
                row_count,
                expected_count,
            )
        raise RuntimeError(
            f"{table} is still wrong after {MAX_WRITE_ATTEMPTS} attempts"
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        load_id: str,
        index_col: str,
        range_rows: int = BATCH_ROWS,
    ) -> int:
        """Append `df` to a table, creating it if needed. Return the number of rows inserted.

        `index_col` must be a contiguous, zero-based row index. Each transaction inserts at most
        `range_rows` rows and records its progress in a ledger table. Rerunning with the same
        `load_id` inserts only the missing rows, or raises `InputChangedError` if the input changed.
        """
        digest = hashlib.blake2b(
            f"{table}/{load_id}".encode(), digest_size=7
        ).hexdigest()
        load_key = int(digest, 16)
        staging_table = f"{table}_{digest}"
        ranges_df = df.withColumn(
            "range_start", col(index_col) - col(index_col) % range_rows
        )
        ranges_df = stage(ranges_df, "ranges", partition_by="range_start")
        checksum = fingerprint(ranges_df.drop("range_start"))
        n_rows = ranges_df.count()
        n_loaded = self._rows_in_ledger(load_id, load_key, checksum)
        if not self.has_table(table):
            self.replace(table, df.limit(0))

        columns = ", ".join(map(self._quoted, df.columns))
        for start in range(
            n_loaded - n_loaded % range_rows,
            n_rows if n_loaded < n_rows else 0,
            range_rows,
        ):
            pending_df = ranges_df.where(
                (col("range_start") == start) & (col(index_col) >= n_loaded)
            )
            self.replace(
                staging_table,
                pending_df.drop("range_start").repartition(self.connections, index_col),
            )
            end = min(start + range_rows, n_rows)
            self._execute(
                f"INSERT INTO {LEDGER_TABLE} VALUES ({load_key}, {end}, {checksum})",
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
                f"DROP TABLE {staging_table}",
            )
        return n_rows - n_loaded

    def read(self, table: str, partition_col: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on an integer column."""
        quoted_col = self._quoted(partition_col)
        lower_bound, upper_bound = self._numbers(
            f"SELECT MIN({quoted_col}), MAX({quoted_col}) FROM {table}"
        )
        n_partitions = min(
            self.connections, (upper_bound - lower_bound) // self.rows_per_request + 1
        )
        reader = self.spark.read.format("jdbc").options(**self._options(table))
        return reader.load(
            partitionColumn=partition_col,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=n_partitions,
        )

    def has_table(self, table: str) -> bool:
        """Return whether a table with this unquoted name exists in the current schema."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                table = table.upper()
            elif metadata.storesLowerCaseIdentifiers():
                table = table.lower()
            result_set = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), table, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table:
                    return True
            return False

    def _rows_in_ledger(self, load_id: str, load_key: int, checksum: int) -> int:
        if not self.has_table(LEDGER_TABLE):
            self._execute(
                f"CREATE TABLE {LEDGER_TABLE} (load_key BIGINT NOT NULL, range_end BIGINT NOT NULL,"
                " input_hash BIGINT NOT NULL, PRIMARY KEY (load_key, range_end))"
            )
        n_loaded, stored_checksum = self._numbers(
            f"SELECT MAX(range_end), MAX(input_hash) FROM {LEDGER_TABLE}"
            f" WHERE load_key = {load_key}"
        )
        if n_loaded and stored_checksum != checksum:
            raise InputChangedError(load_id)
        return n_loaded

    def _credentials(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {name: value for name, value in credentials.items() if value is not None}

    def _options(self, table: str) -> dict[str, str | int]:
        batch_options = {
            "batchsize": self.rows_per_request,
            "fetchsize": self.rows_per_request,
        }
        return {
            "url": self.url,
            "dbtable": table,
            **batch_options,
            **self._credentials(),
        }

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a connection for one transaction: commit on success, roll back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._credentials().items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _execute(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def _numbers(self, query: str) -> list[int]:
        """Return the single row of an aggregate query as integers, reading NULL as 0."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getLong(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]
