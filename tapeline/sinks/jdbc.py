"""JDBC tables for relational databases that support transactions and ANSI-quoted identifiers.

Spark's JDBC writer commits per task. A failed job would leave a partial write, and a task whose
executor is lost just after committing would write duplicates. Instead, executors write to a staging
table in parallel, and a single transaction inserts the rows of one attempt per task into the target.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager, nullcontext

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    pandas_udf,
    spark_partition_id,
)

from tapeline.catalog import Columns
from tapeline.sinks.parquet import create_empty_df

# ``numPartitions`` limits the number of concurrent database connections.
_DEFAULT_OPTIONS = {
    "numPartitions": "32",
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}

# Standard SQLSTATE classes for row-level errors: data exception and integrity constraint violation.
_ROW_ERROR_SQLSTATE_CLASSES = ("22", "23")

_MAX_REJECTED_ROWS = 1000


class JdbcTable:
    """The table ``dbtable`` at ``url``. Accepts Spark's JDBC options plus ``stagingTable`` and ``maxRefused``.

    An append creates the table or adds missing columns. Appends are atomic, and idempotent when given a
    batch id: the transaction that inserts the rows also records the id in a batch log table. The names of
    that table and the staging tables are prefixed with ``stagingTable``, which defaults to ``dbtable``.
    Set it to keep them out of a schema monitored by a CDC connector.

    By default, a row rejected by the database rolls back the append. If ``on_rejected`` is given, it receives
    the rejected rows with the database error in ``reason``, and the rest are inserted. Isolating each one
    takes dozens of statements, so the whole append still fails if more than ``maxRefused`` are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        columns: Columns,
        options: Mapping[str, str],
        on_rejected: Callable[[DataFrame], object] | None = None,
    ):
        self.spark = spark
        self.columns = columns
        self.name = options["dbtable"]
        self._options = _DEFAULT_OPTIONS | dict(options)
        self._staging_prefix = self._options.pop("stagingTable", self.name)
        self._batches = f"{self._staging_prefix}_batches"
        self._max_refused = int(self._options.pop("maxRefused", _MAX_REJECTED_ROWS))
        self._set_aside = on_rejected

    def read(self) -> DataFrame:
        """Read the configured columns, partitioning by ``id`` range unless ``partitionColumn`` is set."""
        partition_options = {}
        if "id" in self.columns and "partitionColumn" not in self._options:
            low, high = self._load(
                f'(SELECT MIN("id") AS low, MAX("id") AS high FROM {self.name}) AS extent'
            ).first()
            partition_options = {
                "partitionColumn": "id",
                "lowerBound": str(low or 0),
                "upperBound": str(high or 0),
            }
        return self._load(self.name, **partition_options).select(*self.columns)

    def has_batch(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` has been committed."""
        self._create_if_missing(
            self._batches,
            {"batch": "string"},
            createTableColumnTypes="batch VARCHAR(255)",
        )
        return not self._load(self._batches).where(col("batch") == batch_id).isEmpty()

    def append(self, rows: DataFrame, batch_id: str | None = None) -> int:
        """Append ``rows`` and return the number of rows written."""
        if batch_id and self.has_batch(batch_id):
            return 0
        self._create_or_widen()
        with self._staged(rows.select(*self.columns)) as staging:
            try:
                return self._move_all(staging, batch_id)
            except Py4JJavaError as error:
                if not (self._set_aside and _get_row_error_message(error)):
                    raise
            return self._move_accepted(staging, batch_id)

    def _insert_from(self, staging: str) -> str:
        column_list = ", ".join(f'"{name}"' for name in self.columns)
        return f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {staging} AS staged"

    def _enter(self, execute: Callable[..., int], batch_id: str | None) -> None:
        if batch_id:
            execute(f"INSERT INTO {self._batches} VALUES (?)", batch_id)

    def _move_all(self, staging: str, batch_id: str | None) -> int:
        with self._transaction() as execute:
            self._enter(execute, batch_id)
            return execute(f"""{self._insert_from(staging)}
                JOIN (SELECT "_part", MIN("_attempt") AS "_attempt" FROM {staging} GROUP BY "_part") AS firsts
                ON staged."_part" = firsts."_part" AND staged."_attempt" = firsts."_attempt"
                """)

    def _move_accepted(self, staging: str, batch_id: str | None) -> int:
        """Insert the valid staged rows in one transaction, bisecting failed ranges to isolate rejected rows."""
        with self._transaction() as execute:
            first_attempts_sql = (
                f'SELECT MIN("_attempt") FROM {staging} GROUP BY "_part"'
            )
            execute(
                f'DELETE FROM {staging} WHERE "_attempt" NOT IN ({first_attempts_sql})'
            )
            execute(f'CREATE INDEX rows_{uuid.uuid4().hex[:12]} ON {staging} ("_row")')
        ranges = [
            self._load(
                f'(SELECT MIN("_row") AS low, MAX("_row") AS high FROM {staging}) AS extent'
            ).first()
        ]
        inserted_count, row_errors = 0, {}
        with self._transaction(savepoints=True) as execute:
            self._enter(execute, batch_id)
            while ranges:
                low, high = ranges.pop()
                try:
                    inserted_count += execute(
                        f'{self._insert_from(staging)} WHERE "_row" BETWEEN ? AND ?',
                        low,
                        high,
                    )
                except Py4JJavaError as error:
                    if not (reason := _get_row_error_message(error)) or (
                        low == high and len(row_errors) == self._max_refused
                    ):
                        raise
                    if low == high:
                        row_errors[low] = reason
                    else:
                        mid = (low + high) // 2
                        ranges += [(mid + 1, high), (low, mid)]
            # Quarantine rejected rows before committing, so a crash cannot lose them.
            rows = self._load(staging).where(col("_row").isin(list(row_errors)))
            errors_df = self.spark.createDataFrame(
                list(row_errors.items()), "_row bigint, reason string"
            )
            self._set_aside(
                rows.join(errors_df, "_row").select(*self.columns, "reason")
            )
        return inserted_count

    def _load(self, table: str, **options: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self._options_for(table) | options)
            .load()
        )

    def _save(self, rows: DataFrame, table: str, **options: str) -> None:
        rows.write.format("jdbc").options(**self._options_for(table) | options).mode(
            "append"
        ).save()

    def _options_for(self, table: str) -> dict[str, str]:
        excluded_keys = (
            ()
            if table == self.name
            else ("partitionColumn", "lowerBound", "upperBound")
        )
        return {
            key: value
            for key, value in self._options.items()
            if key not in excluded_keys
        } | {"dbtable": table}

    def _create_if_missing(self, table: str, columns: Columns, **options: str) -> None:
        self._save(create_empty_df(self.spark, columns), table, **options)

    def _create_or_widen(self) -> None:
        empty_df = create_empty_df(self.spark, self.columns)
        empty_df.write.format("jdbc").options(**self._options).mode("ignore").save()
        existing_columns = self._load(f"(SELECT * FROM {self.name}) AS present").columns
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )
        for name in [name for name in self.columns if name not in existing_columns]:
            with self._transaction() as execute:
                execute(
                    dialect.getAddColumnQuery(
                        self.name, name, _get_column_type(dialect, empty_df, name)
                    )
                )

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Write ``rows`` to a new staging table, yield its name, and drop it on exit."""
        staging = f"{self._staging_prefix}_{uuid.uuid4().hex[:12]}"
        staging_df = _with_task_attempt(
            rows.withColumn("_row", monotonically_increasing_id())
        )
        self._create_if_missing(staging, dict(staging_df.dtypes))
        try:
            self._save(staging_df, staging)
            yield staging
        finally:
            with self._transaction() as execute:
                execute(f"DROP TABLE {staging}")

    @contextmanager
    def _transaction(self, savepoints: bool = False) -> Iterator[Callable[..., int]]:
        """Yield a function that executes parameterized statements. Commit on success, roll back on error.

        With ``savepoints``, only the failed statement is rolled back and the transaction can continue.
        """
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._options)
        with closing(
            java.sql.DriverManager.getConnection(self._options["url"], properties)
        ) as connection:

            def execute(sql: str, *parameters: str | int) -> int:
                with closing(connection.prepareStatement(sql)) as statement:
                    for index, parameter in enumerate(parameters, start=1):
                        (
                            statement.setString
                            if isinstance(parameter, str)
                            else statement.setLong
                        )(index, parameter)
                    with _savepoint(connection) if savepoints else nullcontext():
                        return statement.executeLargeUpdate()

            connection.setAutoCommit(False)
            try:
                yield execute
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


@contextmanager
def _savepoint(connection) -> Iterator[None]:
    savepoint = connection.setSavepoint()
    try:
        yield
    except Py4JJavaError:
        connection.rollback(savepoint)
        raise
    finally:
        connection.releaseSavepoint(savepoint)


def _get_row_error_message(error: Py4JJavaError) -> str | None:
    """Return the database message for a row-level error, or None for any other error."""
    cause = error.java_exception
    sql_state = cause.getSQLState() if "getSQLState" in dir(cause) else None
    return (
        cause.getMessage()
        if sql_state and sql_state.startswith(_ROW_ERROR_SQLSTATE_CLASSES)
        else None
    )


def _get_column_type(dialect, rows: DataFrame, column_name: str) -> str:
    """Return the database type Spark would use for the column when creating a table."""
    jdbc_utils = (
        rows.sparkSession._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
    )
    return jdbc_utils.getJdbcType(
        rows._jdf.schema().apply(column_name).dataType(), dialect
    ).databaseTypeDefinition()


def _with_task_attempt(rows: DataFrame) -> DataFrame:
    """Add the partition id as ``_part`` and the task attempt id, which changes on recomputation, as ``_attempt``."""

    @pandas_udf("bigint")
    def get_attempt_id(partition_ids: pd.Series) -> pd.Series:
        return pd.Series(TaskContext.get().taskAttemptId(), index=partition_ids.index)

    return rows.withColumn("_part", spark_partition_id()).withColumn(
        "_attempt", get_attempt_id("_part")
    )
