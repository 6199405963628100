"""Test analytics that go beyond plain SQL against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pickmetrics import schemas
from pickmetrics.analytics import queries
from pickmetrics.analytics.affinity import article_pair_affinity
from pickmetrics.analytics.components import connected_components
from pickmetrics.analytics.estimates import (
    approx_period_distincts,
    store_daily_sketches,
)
from pickmetrics.analytics.repacking import first_fit_decreasing
from pickmetrics.analytics.trends import segment_monthly_ranking, smoothed_kpi_trend
from pickmetrics.definitions import build_sql
from tests.builders import history_row, pick, sources, table, values
from tests.comparing import run_reference_sql

CAPACITY = 62.5 + 1e-9


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_definition(definition, folder):
    return run_reference_sql(build_sql(definition), folder).to_pylist()


def reference_container_count(volumes):
    loads = []
    for volume in sorted(volumes, reverse=True):
        container_index = next(
            (i for i, load in enumerate(loads) if load + volume <= CAPACITY), None
        )
        if container_index is None:
            loads.append(volume)
        else:
            loads[container_index] += volume
    return len(loads)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 625).map(lambda n: n / 10), st.integers(1, 25), max_size=12
    )
)
def test_run_length_packing_matches_per_item_packing(counts):
    expected = reference_container_count(Counter(counts).elements())
    assert (
        first_fit_decreasing(sorted(counts.items(), reverse=True), CAPACITY) == expected
    )


def test_packing_runtime_is_independent_of_item_counts():
    assert (
        first_fit_decreasing(
            [(40.0, 10**12), (20.0, 4 * 10**12), (5e-324, 7)], CAPACITY
        )
        == 2e12
    )


def test_repack_estimate(spark, folder):
    deliveries = defaultdict(list)
    for row in run_definition("enrich_positions", folder):
        if (row["line_volume"] or 0) > 0 and row["stop_id"] and row["container_id"]:
            deliveries[row["pick_date"], row["stop_id"]].append(row)

    actual = queries.container_repack_estimate(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(deliveries)
    for result in actual:
        rows = deliveries[result[:2]]
        volumes = [row["line_volume"] for row in rows]
        assert result[2:] == (
            len(rows),
            pytest.approx(sum(volumes)),
            len({row["container_id"] for row in rows}),
            reference_container_count(volumes),
            sum(volume > CAPACITY for volume in volumes),
        )


def test_connected_components_handles_chain_and_hub_spanning_chunks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "60"})
    chain = [f"{n:03d}" for n in random.Random(3).sample(range(1000), 400)]
    spokes = [f"{n:03d}s" for n in range(200)]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, "hub") for spoke in spokes),
        ("x", "y"),
        ("z", "z"),
    ]
    edges_df = spark.createDataFrame(edges, "a string, b string")

    groups = defaultdict(list)
    for node, component in connected_components(
        edges_df, batches_per_chunk=1
    ).collect():
        groups[component].append(node)
    expected = [chain, [*spokes, "hub"], ["x", "y"]]
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize(("min_lists", "block_size"), [(3, 4), (1, 10), (4, 100)])
def test_pair_affinity_is_exact_regardless_of_block_size(spark, min_lists, block_size):
    rng = random.Random(4)
    lengths = [40, 35, 30, 30, 12, 9, *(rng.randrange(1, 6) for _ in range(150))]
    pick_lists = [sorted(map(str, rng.sample(range(45), length))) for length in lengths]
    picks = [
        pick(pick_list_id=f"K{n}", article_id=a)
        for n, ids in enumerate(pick_lists)
        for a in ids
    ]

    article_counts = Counter(article for articles in pick_lists for article in articles)
    pair_counts = Counter(
        pair for articles in pick_lists for pair in combinations(articles, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            article_counts[a],
            article_counts[b],
            count * len(pick_lists) / (article_counts[a] * article_counts[b]),
        )
        for (a, b), count in sorted(pair_counts.items())
        if count >= min_lists
    ]
    actual = article_pair_affinity(
        sources(spark, picks * 2).picks, min_lists, block_size
    )
    assert values(actual, *actual.columns) == expected


@pytest.mark.parametrize("alpha", [0.2, 0.95])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, alpha):
    rng = random.Random(5)
    series = [rng.choice([rng.random()] * 50 + [1e12]) for _ in range(3500)]
    rows = [
        history_row(date(2005, 1, 1) + timedelta(2 * n), value=v)
        for n, v in enumerate(series)
    ]
    expected = series[:1]
    for value in series[1:]:
        expected.append(alpha * value + (1 - alpha) * expected[-1])

    trend = smoothed_kpi_trend(table(spark, schemas.HISTORY, rows), alpha)
    actual = values(trend.filter("metric = 'utilization'"), "step", "smoothed")
    assert [smoothed for _, smoothed in actual] == pytest.approx(expected, rel=1e-11)


def test_nearly_equal_segments_share_a_rank(spark):
    means = {"a": 2.0, "b": 2.0 + 5e-10, "c": 2.0 - 1e-8, "d": 3.0}
    rows = [
        history_row(segment=segment, value=value) for segment, value in means.items()
    ]
    ranking = segment_monthly_ranking(table(spark, schemas.HISTORY, rows))
    assert dict(values(ranking, "segment", "segment_rank")) == {
        "a": 2,
        "b": 2,
        "c": 4,
        "d": 1,
    }


def test_period_distinct_counts_are_within_tolerance(spark, folder):
    rows_by_date = defaultdict(list)
    for row in run_definition("accepted_picks", folder):
        rows_by_date[row["pick_date"]].append(row)

    actual = queries.approx_period_distincts(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == list(
        product(sorted(rows_by_date), ["month", "year"])
    )
    for end_date, period, day_count, *estimates in actual:
        start_date = end_date.replace(
            day=1, month=end_date.month if period == "month" else 1
        )
        daily_rows = [
            rows for day, rows in rows_by_date.items() if start_date <= day <= end_date
        ]
        assert day_count == len(daily_rows)
        for estimate, column in zip(estimates, ("order_id", "article_id", "stop_id")):
            ids = {row[column] for rows in daily_rows for row in rows} - {None, ""}
            assert is_within_tolerance(estimate, len(ids))


def test_storing_sketches_overwrites_only_matching_dates(spark, tmp_path):
    first_run = [pick(date_packed=20240304), pick(order_id="withdrawn")]
    for picks in (first_run, [pick(order_id="O2")]):
        store_daily_sketches(sources(spark, picks).picks, str(tmp_path))
    actual = approx_period_distincts(spark, str(tmp_path)).filter("period = 'month'")
    assert values(actual, "days", "orders", "stops") == [(1, 1, 1), (2, 2, 1)]


def test_daily_preview_is_within_tolerance(spark, folder):
    groups = defaultdict(list)
    for row in run_definition("site_pick_lines", folder):
        groups[row["pick_date"], row["site"]].append(row)

    actual = queries.approx_daily_preview(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for result in actual:
        rows = groups[result[:2]]
        distinct_lines = {
            tuple(row[name] for name in schemas.PICK_LINES.names) for row in rows
        }
        assert result.pick_rows == len(rows)
        assert is_within_tolerance(result.positions, len(distinct_lines))
        assert is_within_tolerance(
            result.containers, len({row["container_id"] or "" for row in rows})
        )
        assert is_within_tolerance(
            result.stops, len({row["stop_id"] or "" for row in rows})
        )
        assert result.positions_per_container == result.positions / result.containers
        assert result.positions_per_stop == result.positions / result.stops


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    measurements = defaultdict(list)
    containers = [
        row for row in run_definition("container_fill", folder) if row["container_id"]
    ]
    for row in run_definition("enrich_positions", folder) + containers:
        for measure in ("line_volume", "picks", "utilization"):
            if row.get(measure) is not None:
                measurements[row["pick_date"].replace(day=1), measure].append(
                    row[measure]
                )

    actual = queries.approx_fill_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in actual) == [
        (*key, percentile)
        for key in sorted(measurements)
        for percentile in (10, 50, 90, 99)
    ]
    for month, measure, percentile, count, estimate in actual:
        sorted_values = sorted(measurements[month, measure])
        min_rank = count * (percentile - 1) // 100
        max_rank = math.ceil(count * (percentile + 1) / 100)
        assert count == len(sorted_values)
        assert (
            pytest.approx(estimate, rel=1e-9)
            in sorted_values[max(min_rank - 1, 0) : max_rank]
        )


def test_includes_frequent_articles_and_excludes_rare_articles(spark, folder):
    picks = [
        row for row in run_definition("accepted_picks", folder) if row["article_id"]
    ]
    monthly_totals = Counter(row["pick_date"].replace(day=1) for row in picks)
    counts = Counter(
        (row["pick_date"].replace(day=1), row["article_id"]) for row in picks
    )

    actual = queries.approx_frequent_articles(spark, folder).collect()
    frequent = {
        key for key, count in counts.items() if count >= 0.005 * monthly_totals[key[0]]
    }
    assert frequent <= {row[:2] for row in actual}
    for month, article_id, month_rows, estimate in actual:
        assert month_rows == monthly_totals[month]
        assert counts[month, article_id] >= 0.004 * month_rows
        assert abs(estimate - counts[month, article_id]) <= 0.001 * month_rows
