"""Run the pipeline stages against external systems configured in a TOML file.

    exchange --poll--> responses --extract--> source ..CDC connector..> topics --ingest--> store --bridge--> mirror

The ``exchange`` section sets the API URL and symbols. Each other section sets a Spark ``format``
('parquet' by default) and its options. In option values, ``${table}`` expands to each of the five table
names and any other ``${NAME}`` to an environment variable, which keeps secrets out of the file.
``work_dir`` stores streaming checkpoints, rejected records, reports and the live views of the topics.
"""

import os
import time
import tomllib
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import partial
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tapeline.batch.bridge import insert_or_ignore, quarantine_invalid_rows
from tapeline.catalog import (
    MESSAGE_COLUMNS,
    RESPONSE_COLUMNS,
    TABLES,
    TOPIC_PREFIX,
    Columns,
    TableSpec,
)
from tapeline.operators.changes import row_changes, row_creates
from tapeline.operators.joins import union_all
from tapeline.operators.mirroring import deduplicate_by_id
from tapeline.operators.payloads import FEEDS, Feed, is_successful
from tapeline.operators.topics import find_rejected_messages
from tapeline.parallel import Outcome, for_each_table
from tapeline.sinks.connector import ConnectorTable, Table
from tapeline.sinks.jdbc import JdbcTable
from tapeline.sinks.keyed import KeyedTable
from tapeline.sinks.parquet import AppendTable, create_empty_df, publish
from tapeline.sinks.widening import WideningTable
from tapeline.sources.archive import filter_by_topics, stream_files
from tapeline.sources.exchange import fetch_responses, build_requests
from tapeline.sources.kafka import stream_topics
from tapeline.streaming.ingest import apply_changes, overwrite_by_id
from tapeline.streaming.landing import ResponseLoader
from tapeline.streaming.runner import Streams
from tapeline.streaming.views import VIEWS, TopicStreams
from tapeline.workspace import Folder, report, scratch_copy


class SettingsError(ValueError):
    """Raised when the deployment configuration is incomplete or invalid."""


@dataclass(frozen=True)
class Deployment:
    """A configured pipeline deployment. Each public method runs one stage and is safe to rerun."""

    spark: SparkSession
    settings: Mapping[str, Any] = field(repr=False)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | Path) -> "Deployment":
        try:
            return cls(spark, tomllib.loads(Path(path).read_text()))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read {path}: {error}") from None

    def poll(self) -> dict[str, int]:
        """Poll all five exchange endpoints for every symbol and land the responses as one run."""
        exchange = self._required("exchange")
        if missing_keys := {"url", "symbols"} - set(exchange):
            raise SettingsError(
                f"'exchange' has no {' and no '.join(sorted(missing_keys))}"
            )
        run_id = time.time_ns() // 1_000_000
        requests = build_requests(
            self.spark, _expand_variables(exchange["url"]), exchange["symbols"], run_id
        )
        landing_table, _ = self._landing()
        responses = fetch_responses(
            requests,
            exchange.get("connections", 4),
            exchange.get("timeout_seconds", 10),
        )
        counts = {
            "requests": landing_table.append(responses, str(run_id)),
            "failed": landing_table.read_batch(str(run_id))
            .filter(~is_successful())
            .count(),
        }
        report(self._work_folder, "poll", run_id=run_id, **counts)
        return counts

    def extract(self, trigger_interval: str | None = None) -> list[Outcome]:
        """Incrementally load newly landed responses into the five source tables.

        Generated IDs start at ``first_id``. Set it to false if the tables generate their own ``id``.
        """
        (landing_table, options), first_id = self._landing(), self.settings.get(
            "first_id", 1
        )
        assign_ids = first_id is not False
        sinks = {feed: self._source(feed, assign_ids) for feed in FEEDS}
        loader = ResponseLoader(
            self._work_folder, sinks, first_id if assign_ids else None
        )
        with Streams(self._work_folder, trigger_interval) as streams:
            loader.start(streams, landing_table.read_stream(**options))
        report(self._work_folder, "extract", tables=loader.outcomes())
        return loader.outcomes()

    def ingest(self, trigger_interval: str | None = None) -> None:
        """Stream the five CDC topics into the store, with one query per topic.

        Only create events are applied unless ``all_changes`` is set. If ``quarantine`` is enabled (the
        default), an extra query stores messages that are not valid change events, with the rejection reason.
        """
        all_changes = self.settings.get("all_changes", False)
        unwrap = self.settings.get("unwrap", False)
        if all_changes and self._format("store") != "parquet":
            raise SettingsError(
                "all_changes needs a parquet store, because Spark's writers cannot delete rows"
            )
        with Streams(self._work_folder, trigger_interval) as streams:
            for table in self._tables:
                changes = (row_changes if all_changes else row_creates)(
                    self._messages(table), table, unwrap
                )
                store = self._store(table)
                if isinstance(store, KeyedTable):
                    apply_changes(streams, table.name, changes, store)
                else:
                    overwrite_by_id(streams, table.name, changes, store)
            if self.settings.get("quarantine", True):
                rejects = find_rejected_messages(
                    union_all([self._messages(table) for table in self._tables]), unwrap
                )
                streams.append(
                    "quarantine",
                    rejects,
                    AppendTable(streams.folder / "quarantine", dict(rejects.dtypes)),
                )

    def watch(self, trigger_interval: str | None = None) -> None:
        """Update the live views listed in ``views`` from the topics."""
        view_names = self._required("views")
        if unknown_views := [name for name in view_names if name not in VIEWS]:
            raise SettingsError(
                f"there is no view {', '.join(unknown_views)}; choose from {', '.join(VIEWS)}"
            )
        with Streams(self._work_folder / "views", trigger_interval) as streams:
            for name in view_names:
                VIEWS[name](
                    streams,
                    TopicStreams(self._messages, self.settings.get("unwrap", False)),
                )

    def bridge(self) -> list[Outcome]:
        """Insert store rows with new IDs into the five mirror tables, creating the tables if needed.

        The ``constraints`` section may list ``unique`` and ``required`` columns per table. Conflicting rows are
        ignored, and rows with a null required column are quarantined under ``refused``. Rows the database
        rejects for any other reason are quarantined under ``turned_down`` and also count as ``refused``.
        """

        def copy_table(table: TableSpec) -> dict[str, int]:
            def quarantine_rejected(df: DataFrame) -> None:
                nonlocal rejected_count
                rejected_count = publish(
                    df, self._work_folder / "turned_down" / table.name
                ).count()

            rejected_count = 0
            mirror, store = self._table(
                "mirror", table.name, table.stored, quarantine_rejected
            ), self._store(table)
            mirror.append(create_empty_df(self.spark, table.stored))
            constraints = self.settings.get("constraints", {}).get(table.name, {})
            required, unique = [
                "id",
                *constraints.get("required", ()),
            ], constraints.get("unique", ())
            is_keyed = isinstance(store, KeyedTable)
            # External stores are slow to scan and can change between reads, so copy from a single snapshot.
            with (nullcontext if is_keyed else scratch_copy)(store.read()) as store_df:
                valid_df, invalid_df = quarantine_invalid_rows(
                    store_df, required, self._work_folder / "refused" / table.name
                )
                counts = insert_or_ignore(
                    valid_df if is_keyed else deduplicate_by_id(valid_df, "ts_ms"),
                    mirror,
                    unique=unique,
                )
                return counts | {
                    "ignored": counts["ignored"] - rejected_count,
                    "refused": invalid_df.count() + rejected_count,
                }

        outcomes = for_each_table(self.spark, copy_table, self._tables)
        report(self._work_folder, "bridge", tables=outcomes)
        return outcomes

    @property
    def _work_folder(self) -> Folder:
        return Folder(self.spark, _expand_variables(self._required("work_dir")))

    @property
    def _tables(self) -> list[TableSpec]:
        return [
            replace(table, topic_prefix=self.settings.get("topic_prefix", TOPIC_PREFIX))
            for table in TABLES
        ]

    def _required(self, name: str) -> Any:
        if name not in self.settings:
            raise SettingsError(f"the deployment has no '{name}'")
        return self.settings[name]

    def _format(self, section: str) -> str:
        return _expand_variables(self._required(section).get("format", "parquet"))

    def _section(self, name: str, table: str = "") -> tuple[str, dict[str, str]]:
        format_name = self._format(name)
        options = {
            key: _expand_variables(value, table=table)
            for key, value in self._required(name).items()
            if key != "format"
        }
        if format_name == "parquet" and "path" not in options:
            raise SettingsError(f"'{name}' needs a path or a format")
        if format_name == "jdbc" and not {"url", "dbtable"} <= set(options):
            raise SettingsError(f"'{name}' needs a url and a dbtable")
        return format_name, options

    def _landing(self) -> tuple[AppendTable, dict[str, str]]:
        """Return the landing table for responses and its streaming read options."""
        format_name, options = self._section("responses")
        if format_name != "parquet":
            raise SettingsError("'responses' must be a parquet folder")
        return (
            AppendTable(Folder(self.spark, options.pop("path")), RESPONSE_COLUMNS),
            options,
        )

    def _messages(self, table: TableSpec) -> DataFrame:
        format_name, options = self._section("topics", table.name)
        if format_name == "kafka":
            return stream_topics(self.spark, [table], options)
        return filter_by_topics(
            stream_files(self.spark, options.pop("path"), MESSAGE_COLUMNS, **options),
            table,
        )

    def _table(
        self,
        section: str,
        name: str,
        columns: Columns,
        on_rejected: Callable[[DataFrame], object] | None = None,
    ) -> Table:
        format_name, options = self._section(section, name)
        if format_name == "parquet":
            return AppendTable(Folder(self.spark, options["path"]), columns)
        if format_name == "jdbc":
            return JdbcTable(self.spark, columns, options, on_rejected)
        return ConnectorTable(self.spark, format_name, columns, options)

    def _source(self, feed: Feed, with_id: bool) -> Table:
        columns = ({"id": "bigint"} if with_id else {}) | feed.columns
        table_factory = partial(self._table, "source", feed.name)
        if feed.widens:
            return WideningTable(
                table_factory, columns, self._work_folder / "columns" / feed.name
            )
        return table_factory(columns)

    def _store(self, table: TableSpec) -> Table | KeyedTable:
        format_name, options = self._section("store", table.name)
        if format_name == "parquet":
            return KeyedTable(Folder(self.spark, options["path"]), table.stored, ["id"])
        return self._table("store", table.name, table.stored)


def _expand_variables(value: object, **variables: str) -> str:
    try:
        return Template(str(value)).substitute(os.environ, **variables)
    except KeyError as missing:
        raise SettingsError(f"the environment variable {missing} is not set") from None
    except ValueError:
        raise SettingsError(
            "a dollar sign that starts no ${NAME} must be written as $$"
        ) from None
