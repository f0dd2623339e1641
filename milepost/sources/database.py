"""Raw and summary tables in a SQL database: PostgreSQL, or Derby for local testing.

Spark's JDBC writer only supports inserts, so the executors load each batch into a staging table,
which is then merged into the target table in a single transaction.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    java_method,
    lit,
    sha2,
    struct,
    to_json,
    unix_seconds,
)

from milepost.operators.summaries import with_summary_json
from milepost.sources.tables import Step

# Spark config key for the JDBC URL of a database reachable from all executors.
DATABASE_URL_SETTING = "spark.milepost.databaseUrl"

_BATCH_ROWS = 1_000


class _Dialect(NamedTuple):
    types: Mapping[str, str]
    """SQL type for each logical column type."""
    from_staged: Mapping[str, str]
    """Cast templates for logical types that must be converted from staged text."""
    merge: str
    update: str
    leave: str
    """Merge clauses for an existing key: ``update`` sets columns, ``leave`` does nothing."""
    no_such_table: str
    compares_texts: bool


_DIALECTS = {
    "postgresql": _Dialect(
        types={
            "number": "BIGINT",
            "time": "TIMESTAMPTZ",
            "text": "TEXT",
            "json": "JSONB",
        },
        from_staged={"json": "{}::jsonb"},
        merge="""INSERT INTO {table} ({columns}) SELECT {values} FROM {staging} s
            ON CONFLICT (row_key) {if_stored}""",
        update="DO UPDATE SET ({updated}) = ROW ({excluded})",
        leave="DO NOTHING",
        no_such_table="42P01",
        compares_texts=True,
    ),
    "derby": _Dialect(
        types={"number": "BIGINT", "time": "TIMESTAMP", "text": "CLOB", "json": "CLOB"},
        from_staged={},
        merge="""MERGE INTO {table} t USING {staging} s ON t.row_key = s.row_key {if_stored}
            WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})""",
        update="WHEN MATCHED THEN UPDATE SET {assignments}",
        leave="",
        no_such_table="42X05",
        compares_texts=False,
    ),
}

# A retried task may have staged its rows twice, so deduplicate by key before merging.
_PRE_MERGE_STATEMENTS = (
    "DELETE FROM {table} WHERE row_key IN (SELECT row_key FROM {staging} WHERE is_retracted)",
    "DELETE FROM {staging} WHERE is_retracted",
    "CREATE INDEX {staging}_key ON {staging} (row_key, copy_id)",
    """DELETE FROM {staging} s WHERE s.copy_id > (
        SELECT MIN(o.copy_id) FROM {staging} o WHERE o.row_key = s.row_key)""",
)


class _SqlTable:
    """A table in the database at the JDBC ``url``, created if it does not exist.

    The primary key ``row_key`` is a hash of the key columns, so IDs can have any length and
    distinct IDs never compare equal under the database's collation.
    """

    columns: Mapping[str, str]
    key: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        properties: Mapping[str, str] | None = None,
        num_connections: int = 8,
    ):
        if not all(part.isidentifier() for part in table.split(".")):
            raise ValueError(f"not a plain table name: {table!r}")
        dialect_name = url.removeprefix("jdbc:").partition(":")[0]
        if dialect_name not in _DIALECTS:
            raise ValueError(
                f"unsupported database {dialect_name!r}; use one of {sorted(_DIALECTS)}"
            )
        self.spark = spark
        self.url = url
        self.table = table
        self._properties = dict(properties or {})
        self._connections = num_connections
        self._dialect = _DIALECTS[dialect_name]
        if not self._table_exists():
            self._execute(
                f"CREATE TABLE {table} ({self._definitions()}, row_key CHAR(64) PRIMARY KEY)",
                f"CREATE INDEX {table.rpartition('.')[2]}_by_time ON {table} (ts_unix)",
            )

    def has(self, step: Step | None) -> bool:
        """Return False. Steps are not tracked: a replayed merge changes no key, tag or payload."""
        return False

    def read(self) -> DataFrame:
        """Read the table in parallel by key hash range, which avoids skew from bad timestamps."""
        bounds = [
            f"{(i << 16) // self._connections:04x}" for i in range(self._connections)
        ]
        predicates = [
            f"row_key >= '{lo}' AND row_key < '{hi}'"
            for lo, hi in zip(bounds, [*bounds[1:], "g"])
        ]
        reader = self.spark.read.options(
            fetchsize=_BATCH_ROWS, pushDownPredicate=self._dialect.compares_texts
        )
        df = reader.jdbc(
            self.url, self.table, predicates=predicates, properties=self._properties
        )
        return df.toDF(*map(str.lower, df.columns)).select(*self.columns)

    def _merge(
        self,
        df: DataFrame,
        update_cols: Sequence[str] = (),
        retracted: DataFrame | None = None,
    ) -> None:
        """Delete ``retracted`` keys, insert new keys, and set ``update_cols`` on existing rows."""
        df = df.select(*self.columns, lit(False).alias("is_retracted"))
        if retracted is not None:
            deletes_df = retracted.select(*self.key, lit(True).alias("is_retracted"))
            df = df.unionByName(deletes_df, allowMissingColumns=True)
        row_key = sha2(to_json(struct(*self.key)), 256)
        # Unlike Spark's built-in uuid(), this produces different values on each task attempt.
        copy_id = java_method(lit("java.util.UUID"), lit("randomUUID"))
        writer = df.withColumns({"row_key": row_key, "copy_id": copy_id}).write
        writer = writer.options(batchsize=_BATCH_ROWS, numPartitions=self._connections)

        staging_table = f"staging_{uuid.uuid4().hex}"
        metadata_ddl = "is_retracted BOOLEAN, row_key CHAR(64), copy_id CHAR(36)"
        self._execute(
            f"CREATE TABLE {staging_table} ({self._definitions(json='text')}, {metadata_ddl})"
        )
        try:
            writer.jdbc(self.url, staging_table, "append", self._properties)
            pre_merge_sql = (
                sql.format(table=self.table, staging=staging_table)
                for sql in _PRE_MERGE_STATEMENTS
            )
            self._execute(
                *pre_merge_sql, self._merge_statement(staging_table, update_cols)
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _definitions(self, **type_overrides: str) -> str:
        col_types = {
            name: type_overrides.get(dtype, dtype)
            for name, dtype in self.columns.items()
        }
        return ", ".join(
            f"{name} {self._dialect.types[dtype]}" for name, dtype in col_types.items()
        )

    def _merge_statement(self, staging_table: str, update_cols: Sequence[str]) -> str:
        dialect = self._dialect
        columns = {**self.columns, "row_key": "text"}
        values = (
            dialect.from_staged.get(t, "{}").format(f"s.{c}")
            for c, t in columns.items()
        )
        update_clause = dialect.update.format(
            updated=", ".join(update_cols),
            excluded=", ".join(f"excluded.{name}" for name in update_cols),
            assignments=", ".join(f"{name} = s.{name}" for name in update_cols),
        )
        return dialect.merge.format(
            table=self.table,
            staging=staging_table,
            columns=", ".join(columns),
            values=", ".join(values),
            if_stored=update_clause if update_cols else dialect.leave,
        )

    def _table_exists(self) -> bool:
        try:
            self._execute(f"SELECT 1 FROM {self.table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if _sql_state(error) != self._dialect.no_such_table:
                raise
            return False
        return True

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        connection = _connect(self.spark, self.url, self._properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


class RawDatabase(_SqlTable):
    """A SQL table storing the first message per device and second, with its original payload."""

    columns = {
        "ts_unix": "number",
        "ts": "time",
        "dev_id": "text",
        "insertion_time": "time",
        "tag": "text",
        "payload": "text",
        "seq": "number",
    }
    key = ("ts_unix", "dev_id")

    def append_new(self, raw_df: DataFrame, step: Step | None = None) -> None:
        """Insert rows whose key is not already in the table."""
        self._merge(raw_df)


class SummaryDatabase(_SqlTable):
    """A SQL table storing one JSON summary per device, window and route."""

    columns = {
        "ts_unix": "number",
        "ts": "time",
        "dev_id": "text",
        "route_hash": "text",
        "insertion_time": "time",
        "tag": "text",
        "payload": "json",
    }
    key = ("ts_unix", "route_hash", "dev_id")

    def upsert(
        self,
        summaries_df: DataFrame,
        step: Step | None = None,
        retracted: DataFrame | None = None,
    ) -> None:
        """Delete the ``retracted`` keys and upsert the summaries. Existing rows keep their tag."""
        df = with_summary_json(summaries_df).withColumn("payload", col("summary_json"))
        if retracted is not None:
            retracted = retracted.withColumn("ts_unix", unix_seconds("ts"))
        self._merge(df, ("insertion_time", "payload"), retracted)


def session_database(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for the configured JDBC URL, defaulting to an embedded database."""
    configured_url = spark.conf.get(DATABASE_URL_SETTING, None)
    return nullcontext(configured_url) if configured_url else embedded_database(spark)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of a temporary in-memory database. Requires a single-process session."""
    url = f"jdbc:derby:memory:milepost_{uuid.uuid4().hex}"
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )
    _connect(spark, url, {"create": "true"}).close()
    try:
        yield url
    finally:
        try:
            _connect(spark, url, {"drop": "true"})
        except Py4JJavaError as error:
            # Derby signals a successful drop by raising an exception with this SQLSTATE.
            if _sql_state(error) != "08006":
                raise


def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    java_properties = spark._jvm.java.util.Properties()
    java_properties.update(properties)
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)


def _sql_state(error: Py4JJavaError) -> str:
    return error.java_exception.getSQLState()
