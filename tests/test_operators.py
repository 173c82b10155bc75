"""Compare operators with brute-force Python implementations on random data with nulls, duplicates and skewed keys."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest

from tests.compare import nulls_first_key, rows_of
from tierlake.operators.as_of import as_of_join
from tierlake.operators.changes import build_change_feed
from tierlake.operators.dedupe import deduplicate_by_key, find_key_violations
from tierlake.operators.graph import connected_components, resolve_link_chains
from tierlake.operators.merge import merge_scd2_versions
from tierlake.operators.series import exponential_smoothing, running_max_before
from tierlake.operators.timelines import merge_timelines
from tierlake.operators.versions import build_daily_snapshots, find_integrity_violations
from tierlake.plans.loading import upsert_load
from tierlake.plans.run_log import LoadCounts
from tierlake.sources.small_lists import create_local_df

VERSIONS_SCHEMA = "key int, sid int, effective_start_date timestamp_ntz, effective_end_date timestamp_ntz, is_current boolean"
EDGES_SCHEMA = "scope string, node bigint, target bigint"


@pytest.fixture
def chance():
    return random.Random(11)


def random_timestamp(chance) -> datetime:
    """Return a random timestamp, with frequent ties, microsecond offsets and occasional extreme dates."""
    base = chance.choice(
        [datetime(2024, 3, 1)] * 12 + [datetime(1899, 12, 31), datetime(2999, 1, 1)]
    )
    return base + timedelta(
        hours=12 * chance.randrange(24), microseconds=chance.choice([0, 0, 0, 1, -1])
    )


@pytest.fixture
def versions(chance):
    return [
        (
            chance.choice([None, *[0] * 12, *range(25)]),
            sid,
            random_timestamp(chance),
            None if chance.random() < 0.1 else random_timestamp(chance),
            chance.choice([True, False, False, None]),
        )
        for sid in chance.sample(range(1000), 200)
    ]


def test_deduplicate_keeps_entire_max_row_per_key(spark, chance):
    rows = [
        tuple(
            map(
                chance.choice,
                (["a", "B", "é", None], [1, 2, None], [True, False, None]),
            )
        )
        for _ in range(14)
    ]
    expected = {
        row[1]: row for row in sorted(rows, key=lambda row: nulls_first_key(row[::-1]))
    }.values()
    df = create_local_df(spark, rows, "text string, key int, flag boolean").repartition(
        3
    )
    assert rows_of(deduplicate_by_key(df, ["key"], ["flag"])) == Counter(expected)
    assert rows_of(deduplicate_by_key(df, df.columns)) == Counter(set(rows))


def test_key_violations_include_duplicates_conflicts_and_null_keys(spark):
    rows = [(1, "a"), (2, None), (2, None), (3, "a"), (3, "a"), (3, "A"), (None, "a")]
    violations_df = find_key_violations(
        create_local_df(spark, rows, "key int, text string"), ["key"]
    )
    assert rows_of(violations_df) == Counter(
        [(2, 2, 1, "repeat"), (3, 3, 2, "conflict"), (None, 1, 1, "null_key")]
    )


def test_upsert_overwrites_with_nulls_and_keeps_absent_keys(spark, lake):
    schema = "value string, key int, last_loaded_ts timestamp_ntz"
    old_ts = datetime(2024, 1, 1)
    new_ts = datetime(2024, 1, 2)
    target = lake.table("target").replace(
        create_local_df(
            spark, [("a", 1, old_ts), (None, 2, old_ts), ("c", 3, old_ts)], schema
        )
    )
    incoming_df = create_local_df(
        spark, [(None, 1, None), (None, 2, new_ts), ("d", 4, new_ts)], schema
    )
    assert upsert_load(target, incoming_df, ["key"], new_ts) == LoadCounts(
        new=1, updated=1, unchanged=1
    )
    assert rows_of(target.read()) == Counter(
        [(None, 1, None), (None, 2, new_ts), ("c", 3, old_ts), ("d", 4, new_ts)]
    )


def test_upsert_supports_table_with_only_key_and_audit_columns(spark, lake):
    existing_df, incoming_df = (
        create_local_df(spark, [(n, n), (n + 1, n)], "key int, last_loaded_ts int")
        for n in (1, 2)
    )
    target = lake.table("target").replace(existing_df)
    assert upsert_load(
        target, incoming_df, ["key"], datetime(2024, 1, 2)
    ) == LoadCounts(new=1, unchanged=1)
    assert rows_of(target.read()) == Counter([(1, 1), (2, 2), (3, 2)])


def test_scd2_merge_closes_and_inserts_versions(spark):
    schema = "sid int, name string, start int, end int, is_current boolean"
    unchanged = [
        (2, "no start", None, 99, True),
        (3, "no flag", 1, 99, None),
        (4, "first", 1, 5, False),
    ]
    target_df = create_local_df(
        spark, [(1, "old", 1, 99, True), (1, "old", 1, 99, True), *unchanged], schema
    )
    staged = [(1, "new", 1, end, False) for end in (None, 7, 6)] + [
        (2, "x", None, 5, False),
        (3, "x", 1, 5, False),
    ]
    staged += [
        (4, "second", 5, 99, True),
        (5, "twice", 1, 99, True),
        (5, "twice", 1, 99, True),
    ]
    merge_args = (
        target_df,
        create_local_df(spark, staged, schema),
        "sid",
        "start",
        "end",
    )
    assert rows_of(merge_scd2_versions(*merge_args)) == Counter(
        [(1, "old", 1, 7, False)] * 2 + unchanged + staged[-2:]
    )
    assert (4, "second", 5, 99, True) in rows_of(
        merge_scd2_versions(*merge_args, sid_is_reused=True)
    )


def get_sid_as_of(versions, key, as_of_ts):
    """Return the sid of the version effective at `as_of_ts`, preferring the latest start, then the highest sid."""
    candidates = [
        (start, sid)
        for row_key, sid, start, end, _ in versions
        if row_key == key and start <= as_of_ts < (end or datetime.max)
    ]
    return max(candidates)[1] if candidates and key is not None else None


@pytest.mark.parametrize(
    "longest_list", [0, 4, 1000], ids=["all walked", "both ways", "all listed"]
)
def test_as_of_join_handles_nested_validity_intervals(
    spark, chance, versions, longest_list
):
    events = [
        (chance.choice([None, *[0] * 12, *range(30)]), random_timestamp(chance))
        for _ in range(600)
    ]
    joined_df = as_of_join(
        create_local_df(spark, [*events, (0, None)], "key int, at timestamp_ntz"),
        create_local_df(spark, versions, VERSIONS_SCHEMA),
        ["key"],
        "at",
        "sid",
        [],
        longest_list,
    )
    assert rows_of(joined_df) == Counter(
        [
            *((key, ts, get_sid_as_of(versions, key, ts)) for key, ts in events),
            (0, None, None),
        ]
    )


def test_daily_snapshots(spark, versions):
    versions_df = create_local_df(spark, versions, VERSIONS_SCHEMA).drop("is_current")
    expected = [
        (date(2024, 3, day), key, sid)
        for day in range(2, 12)
        for key in range(25)
        if (sid := get_sid_as_of(versions, key, datetime(2024, 3, day))) is not None
    ]
    assert rows_of(
        build_daily_snapshots(
            versions_df, ["key"], "sid", date(2024, 3, 2), date(2024, 3, 11)
        )
    ) == Counter(expected)


def test_finds_version_integrity_violations(spark, versions):
    expected = []
    for key in range(25):
        key_versions = sorted(
            (start, sid, end or datetime.max, is_current)
            for k, sid, start, end, is_current in versions
            if k == key
        )
        current_count = sum(bool(row[3]) for row in key_versions)
        violation_counts = (
            sum(row[2] > next_row[0] for row, next_row in pairwise(key_versions)),
            sum(row[2] < next_row[0] for row, next_row in pairwise(key_versions)),
            sum(row[2] < row[0] for row in key_versions),
        )
        if current_count > 1 or any(violation_counts):
            expected.append((key, len(key_versions), current_count, *violation_counts))
    assert rows_of(
        find_integrity_violations(
            create_local_df(spark, versions, VERSIONS_SCHEMA), ["key"], "sid"
        )
    ) == Counter(expected)


def test_change_feed_reports_reappearing_key_as_delete_then_insert(spark):
    first_ts, second_ts, third_ts = (datetime(2024, 3, day) for day in (1, 2, 3))
    rows = [(1, "a", None, first_ts), (1, "a", None, third_ts)]
    rows += [(2, "a", None, first_ts), (2, "a", None, second_ts), (2, "A", 1, third_ts)]
    changes_df = build_change_feed(
        create_local_df(
            spark, rows, "key int, text string, n int, last_loaded_ts timestamp_ntz"
        ),
        ["key"],
    )
    assert rows_of(changes_df) == Counter(
        [
            (second_ts, 1, "delete", None),
            (third_ts, 1, "insert", None),
            (third_ts, 2, "update", "text,n"),
        ]
    )


def test_resolve_link_chains_handles_long_chains_and_cycles(spark, chance):
    successors = {
        ("chain", node): target
        for node, target in pairwise(chance.sample(range(-500, 500), 300))
    }
    successors |= {
        ("tangle", node): chance.choice([0, chance.randrange(110)])
        for node in range(100)
    }
    successors |= {("loop", node): (node + 1) % 40 for node in range(50)} | {
        ("self", 1): 1,
        ("self", 2): 1,
    }

    def resolve_chain(scope, node):
        for hops in range(len(successors) + 1):
            if (scope, node) not in successors:
                return node, hops
            node = successors[scope, node]
        return None, None

    edges_df = create_local_df(
        spark, [(*start, target) for start, target in successors.items()], EDGES_SCHEMA
    )
    assert rows_of(resolve_link_chains(edges_df, ["scope"])) == Counter(
        (*start, *resolve_chain(*start)) for start in successors
    )


def test_connected_components_handles_long_paths_and_star_graphs(spark, chance):
    edges = [("path", node, node + 1) for node in range(150)] + [
        ("star", node, 0) for node in range(60)
    ]
    edges += [
        ("tangle", chance.randrange(120), chance.randrange(120)) for _ in range(70)
    ] * 2
    expected: dict[tuple, frozenset] = {}
    for scope, *endpoints in (edge for edge in edges if edge[1] != edge[2]):
        component = frozenset().union(
            *(expected.get((scope, node), {(scope, node)}) for node in endpoints)
        )
        expected |= dict.fromkeys(component, component)
    actual = defaultdict(list)
    for row in connected_components(
        create_local_df(spark, edges, EDGES_SCHEMA), ["scope"]
    ).collect():
        actual[row.scope, row.component].append((row.scope, row.node))
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )


def test_graph_operators_return_no_rows_without_edges_between_nodes(spark):
    assert resolve_link_chains(
        create_local_df(spark, [], EDGES_SCHEMA), ["scope"]
    ).isEmpty()
    assert connected_components(
        create_local_df(spark, [("a", 1, 1)], EDGES_SCHEMA), ["scope"]
    ).isEmpty()


def test_exponential_smoothing_uses_entire_series(spark, chance):
    rows = [
        (key, day, chance.randrange(-5, 99))
        for key, num_days in ((1, 3000), (2, 1))
        for day in range(num_days)
    ]
    expected, level = [], None
    for key, day, value in rows:
        forecast = level if day else None
        level = float(value) if forecast is None else 0.25 * value + 0.75 * forecast
        expected.append((key, day, value, level, forecast))
    df = create_local_df(
        spark, chance.sample(rows, len(rows)), "key int, day int, value int"
    )
    assert rows_of(exponential_smoothing(df, ["key"], "day", "value", 0.25)) == Counter(
        expected
    )


def test_running_max_before_excludes_rows_with_same_timestamp(spark, chance):
    start = datetime(2024, 3, 10, 2)
    steps = chance.choices(range(40), k=90)
    rows = [
        (start + timedelta(seconds=20 * step), step + chance.randrange(9))
        for step in steps
    ]
    expected = [
        (
            ts,
            value,
            max(
                (other_value for other_ts, other_value in rows if other_ts < ts),
                default=None,
            ),
        )
        for ts, value in rows
    ]
    running_max_df = running_max_before(
        create_local_df(spark, rows, "at timestamp_ntz, value int"),
        "at",
        "value",
        "front",
    )
    assert rows_of(running_max_df) == Counter(expected)


def test_merge_timelines_picks_latest_version_among_long_overlapping_periods(spark):
    rng = random.Random(5)
    hours = [datetime(2024, 3, 1) + timedelta(hours=hour) for hour in range(200)]
    end_times = [None, *hours]
    rows = [
        (sid % 10 // 9, sid, rng.choice(hours[::3]), rng.choice(end_times), None)
        for sid in range(150)
    ]
    expected = []
    for key in (0, 1):
        key_versions = [
            (start, sid, end or datetime.max)
            for row_key, sid, start, end, _ in rows
            if row_key == key
        ]
        effective_sids = [
            max(
                (row for row in key_versions if row[0] <= hour < row[2]),
                default=(None, None),
            )[1]
            for hour in hours
        ]
        changes = [
            (hour, sid)
            for hour, sid, prev_sid in zip(
                hours, effective_sids, [None, *effective_sids]
            )
            if sid != prev_sid
        ]
        expected += [
            (key, start, end, sid)
            for (start, sid), (end, _) in pairwise([*changes, (None, None)])
        ]
    periods_df = merge_timelines(
        {"winner": create_local_df(spark, rows, VERSIONS_SCHEMA)}, ["key"]
    )
    assert rows_of(
        periods_df.select("key", "valid_from", "valid_to", "winner.sid")
    ) == Counter(expected)
