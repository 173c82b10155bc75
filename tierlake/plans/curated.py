"""Raw to curated layer: cast and transform each table, and track changes per key as SCD Type 2 versions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.types import StructType

from tierlake.functions.columns import all_not_null, resolve_keys
from tierlake.functions.times import timestamp_ntz_literal
from tierlake.operators.casting import cast_by_mapping
from tierlake.operators.dedupe import deduplicate_by_key
from tierlake.operators.loads import (
    LOAD_TIME,
    SOURCE_LOAD_TIME,
    is_in_loads,
    filter_by_load_time,
    get_load_times,
)
from tierlake.operators.merge import CHANGE_TYPE, classify_changes
from tierlake.operators.versions import (
    END,
    PERIOD_COLUMNS,
    START,
    VERSION_SID,
    close_versions_where,
    open_new_versions,
    replay_incremental_loads,
    build_versioned_schema,
    with_source_period,
)
from tierlake.plans.calendar import translate_date_keys, with_calendar_keys
from tierlake.plans.control import Selection, get_table_loads, collect_work_rows
from tierlake.plans.history import HISTORY_WEEK, with_history_week
from tierlake.plans.loading import (
    LateLoadError,
    apply_pending_loads,
    create_or_evolve_table,
    build_partition_filter,
    has_load,
    is_late,
    read_split_by_key_match,
    raise_if_late,
    repair_layout,
    build_key_bloom_filter,
    get_applied_loads,
    with_sids_and_change_metrics,
    write_changes,
)
from tierlake.plans.routes import Routes
from tierlake.plans.run_log import LoadCounts, LogTarget, LoadOutcome, RunLog
from tierlake.plans.runs import (
    make_failure_outcome,
    log_and_raise_on_failure,
    make_log_target,
    run_and_log,
)
from tierlake.session import materialized
from tierlake.sources.mapping import (
    MAPPING_TABLE,
    Field,
    get_fields_by_file,
    write_mapping_if_absent,
)
from tierlake.sources.table import Lakehouse, StoredTable, rebalance_for_write

_RESERVED_COLUMNS = (VERSION_SID, *PERIOD_COLUMNS)


def _curated_name(name: str) -> str:
    return f"source_{name}" if name.lower() in _RESERVED_COLUMNS else name


def restore_source_columns(versions: DataFrame) -> DataFrame:
    """Restore the source column names, using the version start as the load time if that column is missing."""
    timestamped = (
        versions
        if LOAD_TIME in versions.columns
        else versions.withColumn(LOAD_TIME, col(START))
    )
    return timestamped.drop(*_RESERVED_COLUMNS).withColumnsRenamed(
        {_curated_name(name): name for name in _RESERVED_COLUMNS}
    )


@dataclass(frozen=True)
class CuratedTable:
    """An SCD Type 2 table and its load configuration.

    Attributes:
        keys: the business key. Rows with a null key column are excluded. Duplicates are resolved by the
            latest source load time, with ties broken by the greatest column values.
        incremental: whether loads contain only changes. Otherwise each is a full snapshot, and missing keys expire.
        partition_by: the partition columns. If they are part of the key, a load rewrites only the partitions
            in which it closes a version.
        columns: the business columns to keep, by default all except the load time. A column that collides
            with a reserved name, such as ``is_current``, is prefixed with ``source_``.
        condition: a SQL predicate that filters the rows of each load.
        source_period: the start and end columns of a source that provides its own validity periods.
    """

    table: StoredTable
    keys: Sequence[str]
    incremental: bool
    partition_by: Sequence[str] = ()
    columns: Sequence[str] | None = None
    condition: str = "true"
    source_period: tuple[str, str] | None = None

    def catch_up(self, raw: DataFrame, target: LogTarget, log: RunLog) -> None:
        """Apply and log each pending load, oldest first.

        A late-arriving load is merged into the history of an incremental table. For any other table
        it is logged as a failure.
        """
        log_and_raise_on_failure(self.apply_unlogged(raw, target, log.read()), log)

    def apply_unlogged(
        self, raw: DataFrame, target: LogTarget, log_entries: DataFrame
    ) -> list[LoadOutcome]:
        """Apply pending loads like ``catch_up``, but return the outcomes for the caller to log."""

        def apply_load(load_time: datetime) -> LoadCounts:
            if (
                self.incremental
                and not self.source_period
                and is_late(self.table, load_time)
            ):
                self._splice(raw, load_time)
            return self.apply(filter_by_load_time(raw, load_time), load_time)

        self._fit(raw)
        return apply_pending_loads(self.table, raw, apply_load, target, log_entries)

    def apply(self, load: DataFrame, load_time: datetime) -> LoadCounts:
        """Apply the next load unless it has already been applied, and return its row counts."""
        if not has_load(self.table, load_time):
            raise_if_late(self.table, load_time)
            self._fit(load)
            valid_rows = self._usable(load)
            merge_versions = (
                self._correct_versions if self.source_period else self._add_versions
            )
            merge_versions(self._within_reach(valid_rows), valid_rows, load_time)
        return get_applied_loads(self.table)[load_time]

    @property
    def _keys(self) -> list[str]:
        return [_curated_name(key) for key in self.keys]

    def _usable(self, raw: DataFrame) -> DataFrame:
        return (
            raw.filter(self.condition)
            .filter(all_not_null(self.keys))
            .toDF(*map(_curated_name, raw.columns))
        )

    def _within_reach(self, df: DataFrame) -> DataFrame:
        """Read the existing versions that a load may change. A full snapshot may expire any of them."""
        if not self.incremental:
            return self.table.read()
        return read_split_by_key_match(
            self.table, self.table.partitions_matching(df, self._keys), df, self._keys
        )[0]

    def _reduced(
        self, df: DataFrame, keys: Sequence[str], excluded_columns: Sequence[str]
    ) -> DataFrame:
        """Deduplicate by key and conform to the table schema, omitting ``excluded_columns``."""
        deduplicated = deduplicate_by_key(
            df, keys, [SOURCE_LOAD_TIME] if SOURCE_LOAD_TIME in df.columns else []
        )
        return deduplicated.to(
            StructType(
                [
                    column
                    for column in self.table.schema
                    if column.name not in excluded_columns
                ]
            )
        )

    def _add_versions(
        self, existing: DataFrame, df: DataFrame, load_time: datetime
    ) -> None:
        """Apply an SCD Type 2 merge: for each changed key, close the current version and open a new one."""
        incoming = self._reduced(df, self._keys, _RESERVED_COLUMNS)
        expires = None if self.incremental else lit(True)
        changes = open_new_versions(
            classify_changes(
                existing.filter("is_current"), incoming, self._keys, expires=expires
            ),
            load_time,
        )
        write_changes(
            self.table,
            changes,
            self._keys,
            load_time,
            lambda versions: close_versions_where(
                versions, isnotnull(CHANGE_TYPE), load_time
            ),
        )

    def _correct_versions(
        self, existing: DataFrame, df: DataFrame, load_time: datetime
    ) -> None:
        """Upsert versions by key and start time, preserving the ``version_sid`` of updated rows.

        A version missing from a snapshot is closed if open, but not deleted, because this layer retains history.
        """

        def supersede(versions: DataFrame) -> DataFrame:
            return close_versions_where(
                versions.filter(~col(CHANGE_TYPE).eqNullSafe("updated")),
                isnotnull(CHANGE_TYPE),
                load_time,
            )

        incoming = with_source_period(df, *map(_curated_name, self.source_period))
        keys = [*self._keys, START]
        expires = None if self.incremental else col("is_current")
        changes = classify_changes(
            existing,
            self._reduced(incoming, keys, [VERSION_SID]),
            keys,
            (),
            [VERSION_SID],
            expires,
        )
        write_changes(self.table, changes, keys, load_time, supersede)

    def _splice(self, raw: DataFrame, load_time: datetime) -> None:
        """Rebuild the history of a late-arriving load's keys as if the load had arrived in order.

        Newer loads must be replayed, because a previously unchanged row may now open a version.
        Existing versions and newer rows are shuffled only if they pass a Bloom filter on the late keys.
        """
        keys = self._keys
        late_load_ts = timestamp_ntz_literal(load_time)
        replay_times = [
            load_time,
            *(time for time in get_applied_loads(self.table) if time > load_time),
        ]
        replay_loads = raw.filter(is_in_loads(replay_times))
        if get_load_times(replay_loads) != replay_times:
            raise LateLoadError(
                f"the load of {load_time} is late for {self.table.path}, and the newer loads are gone"
            )
        replay_rows = self._usable(replay_loads).withColumn(START, col(LOAD_TIME))
        with materialized(
            filter_by_load_time(replay_rows, load_time).select(*keys).distinct(),
            "late_keys",
        ) as late_keys:
            partitions = self.table.partitions_matching(late_keys, keys)
            bloom_filter = build_key_bloom_filter(
                self.table, partitions, late_keys, keys
            )
            (candidates, passthrough), partition_filter = bloom_filter.split(
                self.table.read(partitions)
            ), build_partition_filter(self.table, partitions, keys)
            matched, unmatched = (
                candidates.join(late_keys, keys, how) for how in ("semi", "anti")
            )
            replay_rows = bloom_filter.split(replay_rows.filter(partition_filter))[
                0
            ].union(replay_rows.filter(~partition_filter))
            deduplicated = self._reduced(
                replay_rows.join(late_keys, keys, "semi"),
                [*keys, START],
                [VERSION_SID, END, "is_current"],
            )
            versions = replay_incremental_loads(
                matched.filter(col(START) < late_load_ts)
                .select(*deduplicated.columns)
                .union(deduplicated),
                keys,
            )
            is_from_late_load = col(START) == late_load_ts
            versions = versions.filter(
                is_from_late_load | (col(CHANGE_TYPE) != "unchanged")
            )
            versions = versions.withColumn(
                CHANGE_TYPE, when(is_from_late_load, col(CHANGE_TYPE))
            )
            versions = versions.join(
                matched.select(*keys, START, VERSION_SID), [*keys, START], "left"
            )
            rebalanced = rebalance_for_write(
                versions.unionByName(unmatched, allowMissingColumns=True),
                self.partition_by,
            )
            observed, metadata = with_sids_and_change_metrics(
                self.table,
                rebalanced.unionByName(passthrough, allowMissingColumns=True),
                load_time,
            )
            output = observed.filter(~col(CHANGE_TYPE).eqNullSafe("unchanged")).drop(
                CHANGE_TYPE
            )
            self.table.rewrite(partitions, output, metadata, shuffle=False)

    def _fit(self, raw: DataFrame) -> None:
        """Create the table, or add new source columns to its schema and apply the configured partitioning."""
        audit_columns = {LOAD_TIME, SOURCE_LOAD_TIME} - set(self.keys)
        business_columns = self.columns or [
            name for name in raw.columns if name not in audit_columns
        ]
        business_schema = StructType()
        for name in business_columns:
            business_schema.add(_curated_name(name), raw.schema[name].dataType)
        create_or_evolve_table(
            self.table, build_versioned_schema(business_schema), self.partition_by
        )
        repair_layout(self.table, self.partition_by)


@dataclass(frozen=True)
class TableRule:
    """The transformation and partitioning specific to one source table.

    If the partition columns are derived from ``derived_from``, they are appended to any key containing that column.
    """

    transform: Callable[[DataFrame], DataFrame] | None = None
    partition_by: Sequence[str] = ()
    derived_from: str | None = None


def build_calendar_rules(read_dates: Callable[[], DataFrame]) -> dict[str, TableRule]:
    """Build the distributor's rules: add calendar keys to dates and invoice lines, and partition facts by date."""
    return {
        "date_dim": TableRule(with_calendar_keys),
        "invoice_detail": TableRule(
            lambda lines: translate_date_keys(lines, read_dates()), ["dt_sid"]
        ),
        "item_history": TableRule(
            with_history_week, [HISTORY_WEEK], "history_date_yyddd"
        ),
    }


def find_source_period_columns(
    start_column: str, columns: Sequence[str]
) -> tuple[str, str]:
    """Resolve a source's start column and the matching end column, such as row_start_dt and row_end_dt."""
    start, end = resolve_keys(
        f"{start_column},{start_column.lower().replace('start', 'end')}", columns
    )
    return start, end


def mapped_file_name(row: Row) -> str:
    """Return the file name used to look up a control row's fields in the field mapping."""
    return f"{row.target_schema}_{row.target_table}"


@dataclass(frozen=True)
class CuratedLayer:
    """Loads the raw tables listed in a control table into the curated layer.

    Attributes:
        rules: optional transformation and partitioning rules, keyed by source table name.
        read_raw: reads a control row's raw table. Defaults to reading the table written by the raw layer.
        honour_source_dates: whether warehouse tables keep their own validity periods or are versioned by load time.
    """

    lake: Lakehouse
    source_name: str
    rules: Mapping[str, TableRule]
    read_raw: Callable[[Row], DataFrame] | None = None
    honour_source_dates: bool = True
    routes: Routes = field(default_factory=Routes)

    def table_of(self, row: Row) -> StoredTable:
        """Return the curated table for a control row."""
        return self.routes.table(self.lake, row, "curated")

    def raw_rows(self, row: Row) -> DataFrame:
        """Read the raw table for a control row."""
        return (
            self.read_raw(row)
            if self.read_raw
            else self.routes.table(self.lake, row, "raw").read()
        )

    def keeps_source_dates(self, row: Row) -> bool:
        """Return whether a control row's table uses the validity periods provided by its source."""
        return row.is_edw and self.honour_source_dates

    def run(
        self,
        control: DataFrame,
        selection: Selection,
        run_time: datetime,
        initial_mapping: DataFrame,
    ) -> dict[int, list[LoadOutcome]]:
        """Apply every selected table's pending loads, and return the outcomes by control id.

        ``initial_mapping`` seeds the mapping table if it does not exist. A raw table is cast if the mapping has
        fields for it. A failed table does not stop the others, and ``RunFailed`` is raised at the end. A failure
        that occurs before any load is logged at ``run_time``.
        """
        log = RunLog(self.lake)
        mapping = self.lake.table(MAPPING_TABLE)
        write_mapping_if_absent(mapping, initial_mapping)
        control_rows = collect_work_rows(get_table_loads(control, selection))
        log_entries = log.read()
        fields_by_file = get_fields_by_file(
            mapping.read(), set(map(mapped_file_name, control_rows))
        )

        def load_table(row: Row) -> list[LoadOutcome]:
            target = make_log_target(row, "curated", self.source_name)
            try:
                transformed = self._transformed(
                    row, fields_by_file.get(mapped_file_name(row), [])
                )
                return self._curated_table(row, transformed.columns).apply_unlogged(
                    transformed, target, log_entries
                )
            except Exception as error:
                return [make_failure_outcome(target, run_time, error)]

        return run_and_log(control_rows, load_table, log)

    def _rule(self, row: Row) -> TableRule:
        return self.rules.get(row.source_table, TableRule())

    def _transformed(self, row: Row, fields: Sequence[Field]) -> DataFrame:
        typed = cast_by_mapping(self.raw_rows(row), fields)
        transform = self._rule(row).transform
        return transform(typed) if transform else typed

    def _curated_table(self, row: Row, columns: Sequence[str]) -> CuratedTable:
        keys = resolve_keys(row.primary_key, columns)
        rule = self._rule(row)
        period_columns = (
            find_source_period_columns(row.load_by_date_column_name, columns)
            if self.keeps_source_dates(row)
            else None
        )
        keys = [*keys, *rule.partition_by] if rule.derived_from in keys else keys
        return CuratedTable(
            self.table_of(row),
            keys,
            row.is_incremental,
            rule.partition_by,
            source_period=period_columns,
        )
