"""Run tierlake jobs from the command line or an orchestrator. Exits with status 1 if any table fails to load."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timedelta
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tierlake.functions.times import current_run_hour
from tierlake.operators.loads import newest_load
from tierlake.plans import warehouse
from tierlake.plans.backfill import DEFAULT_STEPS, copy_slices
from tierlake.plans.chain import (
    ChainFailed,
    LayerChain,
    make_curated_feed_resolver,
    find_raw_date_dim,
)
from tierlake.plans.control import (
    CONTROL_TABLE,
    NewTable,
    Selection,
    add_from_template,
    promote,
    get_table_loads,
    collect_work_rows,
)
from tierlake.plans.curated import CuratedLayer, build_calendar_rules
from tierlake.plans.facts import FACTS, publish_fact
from tierlake.plans.inventory import repair_history
from tierlake.plans.invoice_flow import InvoiceFlow
from tierlake.plans.loading import repair_layout
from tierlake.plans.raw import RawLayer
from tierlake.plans.refresh import WarehouseRefresh
from tierlake.plans.routes import Routes
from tierlake.plans.run_log import RunLog
from tierlake.plans.runs import LoadFailed
from tierlake.plans.semantic import SemanticLayer, dedupe_in_place
from tierlake.plans.skew_study import DEFAULT_SALTS, compare_strategies
from tierlake.session import build_session, cleanup_materialized
from tierlake.sources.broker import FolderBroker, KafkaBroker, generate_test_records
from tierlake.sources.extracts import ExtractReader
from tierlake.sources.mapping import extract_control_mapping, read_mapping_csv
from tierlake.sources.small_lists import MAX_COLLECT_ROWS
from tierlake.sources.table import Lakehouse, TableNotFoundError, StoredTable
from tierlake.streaming import consumer, medallion, quality, restatement, upserts
from tierlake.streaming.readings import WEATHER_TOPIC
from tierlake.streaming.store import BATCH_BYTES, BATCH_RECORDS, StreamStore

Job = Callable[[SparkSession, Namespace], None]

WEATHER_STREAMS = {
    "medallion": medallion.run_medallion,
    "station-hours": medallion.summarise_station_hours,
    "station-sessions": medallion.track_station_sessions,
    "quarantine": quality.divert_faulty,
    "distinct-readings": quality.drop_redeliveries,
    "payload-fields": quality.track_payload_fields,
    "latest-readings": upserts.keep_latest_readings,
    "ingest-statistics": consumer.ingest_with_statistics,
}
# If the backlog were split into micro-batches, these streams' watermarks would drop pending messages as late.
_SINGLE_BACKLOG_STREAMS = ("station-hours", "station-sessions")

_ARGUMENTS = {
    "table": {"help": "the name of a table"},
    "target": {"help": "the name of the table to write"},
    "dimension": {"help": "the table to join to"},
    "fact": {"choices": FACTS},
    "upsert": {"choices": warehouse.UPSERTS},
    "stream": {"choices": WEATHER_STREAMS},
    "topic": {"help": "the topic to write to"},
    "group": {"help": "the consumer group, whose position is kept"},
    "topics": {"nargs": "+", "help": "the topics to read"},
    "statement": {"help": "a Spark SQL query"},
    "query": {"help": "a function in tierlake.queries, such as skew.skew_key_profile"},
    "--lake": {"required": True, "help": "the folder that holds the tables"},
    "--table-format": {"default": "parquet", "help": "the file format of new tables"},
    "--namespace": {
        "help": "keep the tables under their names in this schema of Spark's catalog"
    },
    "--free-storage": {
        "action": "store_true",
        "help": "at the end, delete what this command wrote and superseded",
    },
    "--environment": {
        "help": "keep raw and curated tables in a folder per workspace and layer of this environment"
    },
    "--folder": {
        "nargs": 3,
        "action": "append",
        "default": [],
        "metavar": ("WORKSPACE", "LAYER", "PATH"),
    },
    "--keep-load-times": {
        "action": "store_true",
        "help": "land an extract's loads under their own times",
    },
    "--sid": {"required": True, "help": "the column that identifies a version"},
    "--to": {
        "required": True,
        "help": "the folder that holds the other environment's tables",
    },
    "--extracts": {"required": True, "help": "the folder of source extracts"},
    "--format": {"default": "parquet", "help": "the file format of the extracts"},
    "--source-name": {
        "default": "source",
        "help": "the source system under which loads are logged",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "by default the nearest hour; repeat it to resume a run",
    },
    "--topic": {"help": "take the control rows of this topic"},
    "--workspace": {"help": "only those with this target workspace"},
    "--source-type": {"help": "only those of this source type"},
    "--trigger-frequency": {"help": "only those with this frequency"},
    "--source-schemas": {"nargs": "+", "help": "only those of these source schemas"},
    "--source-tables": {"nargs": "+", "help": "only those of these source tables"},
    "--control-id": {"type": int, "help": "take this control row instead of a topic"},
    "--mapping-csv": {
        "help": "the field mapping to store if there is none; by default the control table's"
    },
    "--dates": {
        "help": "the table that gives invoice lines their calendar keys; by default the landed date_dim"
    },
    "--target-table": {"help": "only the merges into this table"},
    "--source": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "TABLE"),
        "help": "where to read",
    },
    "--partition-by": {
        "nargs": "*",
        "default": [],
        "help": "the columns by which the table is stored",
    },
    "--key": {"required": True, "help": "the key column"},
    "--keys": {"nargs": "+", "required": True, "help": "the key columns"},
    "--already-loaded": {
        "nargs": "+",
        "default": [],
        "help": "the key values that need no copying",
    },
    "--steps": {
        "type": int,
        "default": DEFAULT_STEPS,
        "help": "the number of writes; a stop keeps those done",
    },
    "--stop-after": {"type": int, "help": "end the run after this many writes"},
    "--destination": {
        "nargs": 2,
        "required": True,
        "metavar": ("WORKSPACE", "LAKEHOUSE"),
    },
    "--new": {
        "nargs": 3,
        "action": "append",
        "required": True,
        "metavar": ("SOURCE", "KEY", "TARGET"),
    },
    "--salts": {
        "type": int,
        "default": DEFAULT_SALTS,
        "help": "the ways in which salting splits a key",
    },
    "--broker": {"help": "the Kafka bootstrap servers"},
    "--broker-folder": {"help": "a folder that stands in for the broker"},
    "--archive": {
        "help": "a folder of extracts whose hub_messages are read instead of the broker"
    },
    "--username": {"help": "log in to the broker over TLS"},
    "--password-file": {"type": Path, "help": "a file that holds the password"},
    "--group": {"help": "the consumer group; by default the stream's name"},
    "--prefix": {
        "default": "",
        "help": "goes before the bronze, silver and gold namespaces",
    },
    "--live": {
        "action": "store_true",
        "help": "keep running instead of stopping when caught up",
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "the most that one batch reads from an archive",
    },
    "--batch-records": {
        "type": int,
        "default": BATCH_RECORDS,
        "help": "the most that one batch reads from a broker",
    },
    "--minutes": {
        "type": float,
        "default": 360,
        "help": "the time between two reports",
    },
}
_LAKE_ARGS = ["--lake", "--table-format", "--namespace", "--free-storage"]
_SELECTION_ARGS = [f"--{field.name.replace('_', '-')}" for field in fields(Selection)]
_ROUTE_ARGS = ["--environment", "--folder"]
_RUN_ARGS = [*_LAKE_ARGS, *_ROUTE_ARGS, "--source-name", "--run-time", *_SELECTION_ARGS]
_EXTRACT_ARGS = ["--extracts", "--format"]
_BROKER_ARGS = ["--broker", "--username", "--password-file"]
_STREAM_ARGS = [
    "--lake",
    "--prefix",
    "--live",
    "--archive",
    "--batch-bytes",
    "--batch-records",
    *_BROKER_ARGS,
]

logger = logging.getLogger(__name__)
_parser = ArgumentParser(prog="tierlake", description=__doc__)
_commands = _parser.add_subparsers(required=True, metavar="command")


def _command(name: str, *arg_names: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        parser = _commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        for arg_name in arg_names:
            parser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        parser.set_defaults(job=job)
        return job

    return register


def _build_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(spark, args.lake, args.table_format, args.namespace)


def _build_routes(spark: SparkSession, args: Namespace) -> Routes:
    if not (args.environment or args.folder):
        return Routes()
    folders = {(workspace, layer): path for workspace, layer, path in args.folder}
    return Routes.of(
        _get_table(spark, args, CONTROL_TABLE).read(),
        args.environment or "prod",
        args.lake,
        folders,
    )


def _get_table(spark: SparkSession, args: Namespace, name: str) -> StoredTable:
    return _build_lakehouse(spark, args).table(name)


def _build_source_reader(
    spark: SparkSession, args: Namespace
) -> Callable[[str], DataFrame]:
    return lambda name: _get_table(
        spark, args, dict(args.source).get(name, name)
    ).read()


def _resolve_run_scope(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Selection, datetime]:
    selection = Selection(*(getattr(args, field.name) for field in fields(Selection)))
    return (
        _get_table(spark, args, CONTROL_TABLE).read(),
        selection,
        args.run_time or current_run_hour(spark),
    )


def _build_raw_layer(spark: SparkSession, args: Namespace) -> RawLayer:
    read_extract = ExtractReader(spark, args.extracts, args.format).read_as_delivered
    return RawLayer(
        _build_lakehouse(spark, args),
        args.source_name,
        read_extract,
        _build_routes(spark, args),
        args.keep_load_times,
    )


def _build_curated_layer(
    spark: SparkSession, args: Namespace, control_df: DataFrame
) -> CuratedLayer:
    lake = _build_lakehouse(spark, args)
    routes = _build_routes(spark, args)

    def read_date_dim() -> DataFrame:
        date_dim_df = (
            lake.table(args.dates).read()
            if args.dates
            else find_raw_date_dim(control_df, lake, routes)
        )
        if date_dim_df is None:
            raise TableNotFoundError(
                "no control row has landed date_dim; name a table with --dates"
            )
        return newest_load(date_dim_df)

    return CuratedLayer(
        lake, args.source_name, build_calendar_rules(read_date_dim), routes=routes
    )


def _read_initial_mapping(
    spark: SparkSession, args: Namespace, control_df: DataFrame
) -> DataFrame:
    return (
        read_mapping_csv(spark, args.mapping_csv)
        if args.mapping_csv
        else extract_control_mapping(control_df)
    )


def _free_storage(spark: SparkSession, args: Namespace) -> None:
    routed_roots = (
        _build_routes(spark, args).folders.values() if "environment" in args else ()
    )
    for root in {args.lake, *routed_roots}:
        for table in Lakehouse(spark, root).tables().values():
            table.free_superseded()
    cleanup_materialized(spark)


def _build_kafka_broker(args: Namespace) -> KafkaBroker:
    if not args.broker:
        _parser.error("name a --broker, or the folder that stands in for it")
    password = args.password_file.read_text().strip() if args.password_file else ""
    return KafkaBroker(args.broker, args.username, password)


def _build_publisher(
    spark: SparkSession, args: Namespace
) -> FolderBroker | KafkaBroker:
    return (
        FolderBroker(Lakehouse(spark, args.broker_folder))
        if args.broker_folder
        else _build_kafka_broker(args)
    )


def _run_stream(
    spark: SparkSession,
    args: Namespace,
    topics: Sequence[str],
    start_query: Callable[[StreamStore, DataFrame], object],
) -> None:
    rate_limited = vars(args).get("stream") not in _SINGLE_BACKLOG_STREAMS
    if args.archive:
        messages = ExtractReader(spark, args.archive).stream(
            "hub_messages", args.batch_bytes if rate_limited else None
        )
    else:
        group = args.group or args.stream
        messages = _build_kafka_broker(args).subscribe(
            spark, group, topics, args.batch_records if rate_limited else 0
        )
    store = StreamStore(spark, args.lake, args.prefix, args.live)
    if args.live:
        spark.streams.addListener(consumer.ProgressRecorder(store))
    start_query(store, messages)
    if args.live:
        spark.streams.awaitAnyTermination()


@_command("import", "table", *_LAKE_ARGS, *_EXTRACT_ARGS, "--partition-by")
def _import(spark: SparkSession, args: Namespace) -> None:
    """Import an extract, such as the control table, as a table of the same name."""
    extract_df = ExtractReader(spark, args.extracts, args.format).read_as_delivered(
        args.table
    )
    _get_table(spark, args, args.table).replace(extract_df, args.partition_by)


@_command("raw", *_RUN_ARGS, *_EXTRACT_ARGS, "--keep-load-times")
def _raw(spark: SparkSession, args: Namespace) -> None:
    """Ingest the extracts listed in the control table into the raw layer."""
    _build_raw_layer(spark, args).run(*_resolve_run_scope(spark, args))


@_command("curated", *_RUN_ARGS, "--mapping-csv", "--dates")
def _curated(spark: SparkSession, args: Namespace) -> None:
    """Apply new raw loads to the versioned curated tables."""
    control_df, *scope = _resolve_run_scope(spark, args)
    _build_curated_layer(spark, args, control_df).run(
        control_df, *scope, _read_initial_mapping(spark, args, control_df)
    )


@_command(
    "chain", *_RUN_ARGS, *_EXTRACT_ARGS, "--keep-load-times", "--mapping-csv", "--dates"
)
def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Run the raw, curated and semantic layers as one pipeline and show each table's control totals."""
    control_df, *scope = _resolve_run_scope(spark, args)
    pipeline = LayerChain(
        _build_raw_layer(spark, args), _build_curated_layer(spark, args, control_df)
    )
    try:
        pipeline.run(
            control_df, *scope, _read_initial_mapping(spark, args, control_df)
        ).show(MAX_COLLECT_ROWS)
    except ChainFailed as exc:
        exc.totals.show(MAX_COLLECT_ROWS)
        raise


@_command("semantic", *_LAKE_ARGS, *_ROUTE_ARGS, "--target-table")
def _load_semantic(spark: SparkSession, args: Namespace) -> None:
    """Create or merge into the semantic tables listed in the control table, using their curated sources."""
    lake = _build_lakehouse(spark, args)
    control_df = _get_table(spark, args, CONTROL_TABLE).read()
    feed_resolver = make_curated_feed_resolver(
        CuratedLayer(lake, "", {}, routes=_build_routes(spark, args)),
        collect_work_rows(get_table_loads(control_df)),
    )
    results = SemanticLayer(lake, lake.find, feed_resolver).run(
        control_df, args.target_table
    )
    if results and all(result.outcome == "missing" for _, result in results):
        raise LoadFailed("no semantic table has a source")
    errors = [
        f"control row {row.control_id}: {result.error}"
        for row, result in results
        if result.error
    ]
    if errors:
        raise LoadFailed("; ".join(errors))


@_command("fact", "fact", *_LAKE_ARGS, "--source")
def _rebuild_fact(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a semantic fact table from its curated sources."""
    publish_fact(
        _build_lakehouse(spark, args), args.fact, _build_source_reader(spark, args)
    )


@_command("warehouse", "upsert", *_LAKE_ARGS, "--source")
def _load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Upsert pending staged loads into a warehouse table."""
    warehouse.UPSERTS[args.upsert](
        _get_table(spark, args, args.upsert), _build_source_reader(spark, args)
    )


@_command("refresh", *_LAKE_ARGS, "--source")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh all warehouse tables one load at a time, dimensions before facts, and record control totals."""
    WarehouseRefresh(
        _build_lakehouse(spark, args), _build_source_reader(spark, args)
    ).catch_up()


@_command("invoices", *_LAKE_ARGS, "--source-name", *_EXTRACT_ARGS)
def _invoices(spark: SparkSession, args: Namespace) -> None:
    """Process new invoice loads through all four layers and record control totals."""
    reader = ExtractReader(spark, args.extracts, args.format)
    pipeline = InvoiceFlow(
        _build_lakehouse(spark, args), reader.read("date_dim"), args.source_name
    )
    pipeline.catch_up(reader.read("invoice_detail"))


@_command("copy", "table", "target", *_LAKE_ARGS)
def _copy(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table, such as a semantic dimension, with a full copy of another table."""
    source = _get_table(spark, args, args.table)
    _get_table(spark, args, args.target).replace(
        source.read(), source.partition_by, shuffle=False
    )


@_command(
    "backfill",
    "table",
    *_LAKE_ARGS,
    "--to",
    "--key",
    "--already-loaded",
    "--steps",
    "--stop-after",
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Copy a large table to another environment in resumable batches of key values."""
    source = _get_table(spark, args, args.table)
    target = Lakehouse(spark, args.to, args.table_format).table(args.table)
    options = (args.already_loaded, args.steps, args.stop_after, source.partition_by)
    logger.info("copied %s", copy_slices(source.read(), target, args.key, *options))


@_command("promote", *_LAKE_ARGS, "--to", "--destination")
def _promote(spark: SparkSession, args: Namespace) -> None:
    """Overwrite another environment's control table with this one, updating the target workspace and lakehouse."""
    promoted_df = promote(
        _get_table(spark, args, CONTROL_TABLE).read(), *args.destination
    )
    Lakehouse(spark, args.to, args.table_format).table(CONTROL_TABLE).replace(
        promoted_df
    )


@_command("register", *_LAKE_ARGS, "--new")
def _register(spark: SparkSession, args: Namespace) -> None:
    """Register tables in the control table, using its latest row as a template."""
    control_table = _get_table(spark, args, CONTROL_TABLE)
    control_table.replace(
        add_from_template(control_table.read(), [NewTable(*spec) for spec in args.new])
    )


@_command("repair-layout", "table", *_LAKE_ARGS, "--partition-by")
def _repair_layout(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table unless it is already partitioned by the requested columns."""
    logger.info(
        "rewritten: %s",
        repair_layout(_get_table(spark, args, args.table), args.partition_by),
    )


@_command("repair-history", "table", *_LAKE_ARGS, "--keys", "--sid")
def _repair_history(spark: SparkSession, args: Namespace) -> None:
    """End-date overlapping record versions and move unresolvable ones to <table>_rejects."""
    table, rejects = (
        _get_table(spark, args, name) for name in (args.table, f"{args.table}_rejects")
    )
    repair_history(table, rejects, args.keys, args.sid).groupBy(
        "repair_action"
    ).count().show()


@_command("convert", "table", *_LAKE_ARGS)
def _convert(spark: SparkSession, args: Namespace) -> None:
    """Convert a table to the file format given by --table-format."""
    _get_table(spark, args, args.table).convert(args.table_format)


@_command("dedupe", "table", *_LAKE_ARGS, "--keys")
def _dedupe(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a table in place, keeping one row per key."""
    dedupe_in_place(_get_table(spark, args, args.table), args.keys)


@_command("compact", "table", *_LAKE_ARGS)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by appends and list the table's unreferenced folders."""
    table = _get_table(spark, args, args.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


@_command("drop", "table", *_LAKE_ARGS)
def _drop(spark: SparkSession, args: Namespace) -> None:
    """Drop a table if it exists, without deleting its files."""
    _get_table(spark, args, args.table).drop()


@_command("clear-errors", *_LAKE_ARGS)
def _clear_errors(spark: SparkSession, args: Namespace) -> None:
    """Delete failure entries from the run log for runs that also have a success entry."""
    RunLog(_build_lakehouse(spark, args)).clear_errors()


@_command("weather", "stream", "--group", *_STREAM_ARGS)
def _run_weather_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the weather topic."""
    _run_stream(spark, args, [WEATHER_TOPIC], WEATHER_STREAMS[args.stream])


@_command("consume", "group", "topics", *_STREAM_ARGS)
def _consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the given topics and write their messages as text to the consumer group's table."""
    _run_stream(
        spark,
        args,
        args.topics,
        partial(consumer.consume, group=args.group, topics=args.topics),
    )


@_command("lag", "group", "topics", "--lake", "--prefix", "--extracts", "--minutes")
def _lag(spark: SparkSession, args: Namespace) -> None:
    """Record a consumer group's offset and lag per partition at fixed intervals over the archived messages."""
    store = StreamStore(spark, args.lake, args.prefix)
    archive = ExtractReader(spark, args.extracts)
    messages = archive.stream("hub_messages")
    broker_log = archive.read("hub_messages")
    consumer.record_lag(
        store,
        messages,
        broker_log,
        args.group,
        args.topics,
        timedelta(minutes=args.minutes),
    )


@_command("restate", "--lake", "--prefix")
def _restate(spark: SparkSession, args: Namespace) -> None:
    """Update the restated gold table: append the stream's new windows and recompute those with late readings."""
    store = StreamStore(spark, args.lake, args.prefix)
    gold_table = store.stored(restatement.RESTATED_GOLD)
    restatement.append_new_windows(gold_table, store.read(medallion.GOLD))
    restatement.restate_gold(store.read(medallion.BRONZE), gold_table).show()


@_command("publish", "table", "topic", *_LAKE_ARGS, "--broker-folder", *_BROKER_ARGS)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each row of a table to a topic as a JSON message with no key."""
    _build_publisher(spark, args).publish(
        _get_table(spark, args, args.table).read(), args.topic
    )


@_command("probe", "topic", "--broker-folder", *_BROKER_ARGS)
def _probe_topic(spark: SparkSession, args: Namespace) -> None:
    """Send the numbers 0 to 99 to a topic to check that it accepts writes."""
    _build_publisher(spark, args).send(generate_test_records(spark), args.topic)


@_command("skew-study", "table", "dimension", *_LAKE_ARGS, "--key", "--salts")
def _benchmark_skew(spark: SparkSession, args: Namespace) -> None:
    """Benchmark a join of two tables with each skew mitigation strategy."""
    fact_df, dim_df = (
        _get_table(spark, args, name).read() for name in (args.table, args.dimension)
    )
    compare_strategies(fact_df, dim_df, args.key, [], args.salts).show(truncate=False)


@_command("sql", "statement", *_LAKE_ARGS)
def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the stored tables and show the first rows."""
    _build_lakehouse(spark, args).register_views()
    spark.sql(args.statement).show(truncate=False)


@_command("query", "query", "--extracts")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a folder of extracts and show the first rows."""
    module_name, _, function_name = args.query.partition(".")
    getattr(import_module(f"tierlake.queries.{module_name}"), function_name)(
        spark, args.extracts
    ).show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a Spark session if none is given."""
    args = _parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierlake").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        args.job(spark, args)
    except LoadFailed as exc:
        logger.error("%s", exc)
        return 1
    finally:
        if vars(args).get("free_storage"):
            _free_storage(spark, args)
    return 0
