"""Process tables concurrently so that small tables are not blocked by large ones."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Protocol, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tapeline.catalog import Columns

log = logging.getLogger(__name__)


class _Named(Protocol):
    name: str


Item = TypeVar("Item")
Result = TypeVar("Result")
Spec = TypeVar("Spec", bound=_Named)

# The result of one table's task: its ``table_name``, its counts and an ``error`` message or None.
Outcome = dict[str, str | int | None]


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to all items, submitting their Spark jobs concurrently. Errors are raised after all finish."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def try_run_all(
    spark: SparkSession, tasks: Mapping[str, Callable[[], dict[str, int]]]
) -> list[Outcome]:
    """Run each table's task in parallel. A failed task reports an error instead of counts, and the others continue."""

    def run_task(name: str) -> Outcome:
        try:
            return {"table_name": name, **tasks[name](), "error": None}
        except Exception as error:
            log.exception("table %s failed", name)
            return {"table_name": name, "error": format_error(error)}

    return run_in_parallel(spark, run_task, tasks)


def for_each_table(
    spark: SparkSession, func: Callable[[Spec], dict[str, int]], tables: Iterable[Spec]
) -> list[Outcome]:
    """Apply ``func`` to every table using ``try_run_all``."""
    return try_run_all(spark, {table.name: partial(func, table) for table in tables})


def outcomes_to_df(
    spark: SparkSession, outcomes: Sequence[Outcome], count_columns: Sequence[str]
) -> DataFrame:
    """Return one row per outcome with ``table_name``, the ``count_columns`` (zero if missing) and ``error``."""
    columns: Columns = {
        "table_name": "string",
        **dict.fromkeys(count_columns, "bigint"),
        "error": "string",
    }
    rows = [
        struct(
            *[
                lit(outcome.get(name, 0)).cast(dtype).alias(name)
                for name, dtype in columns.items()
            ]
        )
        for outcome in outcomes
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def format_error(error: Exception) -> str:
    """Format an exception as its type and message, without the JVM stack trace."""
    message, _, _ = str(error).partition("\n\tat ")
    return f"{type(error).__name__}: {message.partition('JVM stacktrace')[0].strip()}"
