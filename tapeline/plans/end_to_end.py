"""End-to-end jobs that run several pipeline stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tapeline.batch.bridge import insert_or_ignore
from tapeline.batch.loads import feed_table, with_serial_ids
from tapeline.catalog import (
    DAILY_TICKER,
    KLINES,
    LATEST_PRICES,
    MESSAGE_COLUMNS,
    ORDER_BOOK,
    RECENT_TRADES,
    TableSpec,
)
from tapeline.functions.epochs import to_micros
from tapeline.functions.numbers import number_from_text
from tapeline.operators.changes import row_creates
from tapeline.operators.envelopes import build_create_messages
from tapeline.operators.joins import union_all
from tapeline.operators.payloads import (
    FEEDS,
    TRADES_FEED,
    filter_by_feeds,
    extract_feed_rows,
    parse_responses,
)
from tapeline.parallel import for_each_table
from tapeline.sinks.keyed import KeyedTable
from tapeline.sinks.parquet import AppendTable, create_empty_df
from tapeline.sinks.unseen import not_yet_in
from tapeline.sources.archive import (
    read_mirror,
    read_responses,
    read_store,
    stream_messages,
    stream_responses,
)
from tapeline.streaming.ingest import apply_changes
from tapeline.streaming.landing import ResponseLoader
from tapeline.streaming.runner import Streams
from tapeline.workspace import Folder, resolve_output_folder, report


def _get_max_value(table: AppendTable, column: str) -> int:
    return (
        (table.read().agg(F.max(column)).first()[0] or 0)
        if table.folder.exists()
        else 0
    )


def responses_to_mirror(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load polled trades through the source table, topic and store into a mirror, and check that row counts match.

    Every stage is incremental, so a rerun completes an interrupted run.
    """
    out = resolve_output_folder(spark, out_dir)
    lineage_columns = {"response_id": "bigint", "captured_at": "timestamp_ntz"}
    source = AppendTable(
        out / "source", {"id": "bigint"} | TRADES_FEED.columns | lineage_columns
    )
    topic = AppendTable(out / "topic", MESSAGE_COLUMNS)
    store = KeyedTable(out / "store", RECENT_TRADES.stored, ["id"])
    mirror = AppendTable(out / "mirror", RECENT_TRADES.stored)

    responses = not_yet_in(
        source,
        filter_by_feeds(read_responses(spark, data_dir), TRADES_FEED),
        ["response_id"],
    ).distinct()
    trades = extract_feed_rows(
        parse_responses(responses, TRADES_FEED),
        TRADES_FEED,
        keep=[*lineage_columns, "place"],
    )
    source.append(
        with_serial_ids(
            trades, ["response_id", "place"], after=_get_max_value(source, "id")
        )
    )

    unpublished_df = source.read().filter(
        col("id") > _get_max_value(topic, "msg_offset")
    )
    encoded_df = unpublished_df.withColumn("time", to_micros(col("time")))
    topic.append(build_create_messages(encoded_df, RECENT_TRADES, "captured_at"))
    with Streams(out) as streams:
        apply_changes(
            streams,
            RECENT_TRADES.name,
            row_creates(topic.read_stream(), RECENT_TRADES),
            store,
        )
    copy_metrics = insert_or_ignore(store.read(), mirror)

    counts = {
        "source": source.read().count(),
        "topic": topic.read().count(),
        "store": copy_metrics["rows_read"],
        "mirror": copy_metrics["mirror_rows"],
    }
    report(out, "stage_rows", **counts)
    if len(set(counts.values())) > 1:
        raise RuntimeError(f"the stages hold different numbers of rows: {counts}")
    return mirror.read().select(*RECENT_TRADES.row, "op")


def topic_to_mirror(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored prices from their topic, sync them to the mirror, and return each row with its origin."""
    out = resolve_output_folder(spark, out_dir)
    columns = LATEST_PRICES.stored | {"origin": "string"}

    store = KeyedTable(out / "store", columns, ["id"])
    store.seed(
        read_store(spark, data_dir, LATEST_PRICES).withColumn("origin", lit("store"))
    )
    with Streams(out) as streams:
        create_events = row_creates(
            stream_messages(spark, data_dir, LATEST_PRICES), LATEST_PRICES
        )
        apply_changes(
            streams,
            LATEST_PRICES.name,
            create_events.withColumn("origin", lit("topic")),
            store,
        )

    mirror = AppendTable(out / "mirror", columns)
    mirror.append(
        read_mirror(spark, data_dir, LATEST_PRICES).withColumn("origin", lit("mirror")),
        "seed",
    )
    report(out, f"sync_{LATEST_PRICES.name}", **insert_or_ignore(store.read(), mirror))
    return mirror.read().select(*LATEST_PRICES.row, "ts_ms", "origin")


def _replicate_to_mirror(
    out: Folder, table: TableSpec, mirror: AppendTable, deliveries: int
) -> dict[str, int]:
    """Publish a source table's new rows as create events, stream them into the store, and sync it to the mirror."""
    [feed] = [feed for feed in FEEDS if feed.name == table.name]
    source = AppendTable(out / "source" / table.name, feed.columns | {"id": "bigint"})
    topic = AppendTable(out / "topic" / table.name, MESSAGE_COLUMNS)
    store = KeyedTable(out / "store" / table.name, table.stored, ["id"])
    if not source.batch_count():
        return {}
    time_columns = {"_captured": col(table.event_time)} | {
        name: to_micros(col(name)) for name in table.times
    }
    create_events = build_create_messages(
        source.read_stream().withColumns(time_columns), table, "_captured"
    )
    with Streams(out) as streams:
        streams.append(
            f"publish_{table.name}",
            create_events.select("*", explode(lit([0] * deliveries))),
            topic,
        )
    with Streams(out) as streams:
        apply_changes(
            streams, table.name, row_creates(topic.read_stream(), table), store
        )
    return insert_or_ignore(store.read(), mirror)


def run_all_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Load all five feeds through source tables, topics and stores into mirrors, and return the mirrors' rows.

    The job simulates a log-based CDC connector with at-least-once delivery by sending each create event
    ``deliveries`` times. A table that fails at any stage is recorded in the report without stopping the
    others, and a rerun resumes every stage where it stopped.
    """
    out = resolve_output_folder(spark, out_dir)
    tables = (RECENT_TRADES, ORDER_BOOK, KLINES, DAILY_TICKER, LATEST_PRICES)
    loader = ResponseLoader(
        out,
        {feed: feed_table(out / "source", feed, id="bigint") for feed in FEEDS},
        first_id=1,
    )
    with Streams(out) as streams:
        loader.start(streams, stream_responses(spark, data_dir))
    mirrors = {
        table: AppendTable(out / "mirror" / table.name, table.stored)
        for table in tables
    }
    outcomes = for_each_table(
        spark,
        lambda table: _replicate_to_mirror(out, table, mirrors[table], deliveries),
        tables,
    )
    report(out, "all_stages", extract=loader.outcomes(), mirror=outcomes)

    def read_mirror_rows(table: TableSpec) -> DataFrame:
        df = (
            mirrors[table].read()
            if mirrors[table].batch_count()
            else create_empty_df(spark, table.stored)
        )
        df = df.select(lit(table.name).alias("table_name"), *table.row)
        is_string_price = table.price in table.numeric_text
        return (
            df.withColumn(table.price, number_from_text(col(table.price)))
            if is_string_price
            else df
        )

    return union_all([read_mirror_rows(table) for table in tables])
