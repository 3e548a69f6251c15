"""Verify that approximate aggregations stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests import brute_force, made_up
from tests.compare import run_named_query
from trendmill.analytics import estimates
from trendmill.plans import estimates as jobs
from trendmill.plans.inputs import load_readings
from trendmill.schemas import COUNTERS


def make_high_cardinality_readings() -> list[dict]:
    """Generate enough videos and tags in one category and month to force every sketch to approximate."""
    rng = random.Random(11)
    return [
        made_up.make_reading(
            f"v{rng.randrange(25_000)}",
            channel_title=f"c{rng.randrange(9_000)}",
            views=int(rng.lognormvariate(9, 2)),
            tags=f"rare{n}|unique{n}|common{int(rng.paretovariate(0.6))}",
        )
        for n in range(40_000)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    feed = (
        made_up.make_edge_case_readings(700, seed=12) + make_high_cardinality_readings()
    )
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("crowded"), trending_feed=feed
    )


@pytest.fixture(scope="module")
def dated(folder) -> list[dict]:
    return [
        row
        for row in run_named_query("readings", folder).to_pylist()
        if row["trending_date"]
    ]


def test_distinct_video_and_channel_counts_are_within_five_percent(
    spark, folder, dated
):
    groups = defaultdict(list)
    for row in dated:
        for period_format in ("%Y-%m", "%Y", "all"):
            groups[
                row["category_id"], row["trending_date"].strftime(period_format)
            ].append(row)
    reach_rows = jobs.approx_distinct_reach(spark, folder).collect()
    assert Counter((r.category_id, r.period) for r in reach_rows) == Counter(
        list(groups)
    )
    for category, period, num_readings, *approx_counts in reach_rows:
        rows = groups[category, period]
        assert num_readings == len(rows)
        for estimate, field in zip(approx_counts, ("video_id", "channel_title")):
            exact_count = len({row[field] for row in rows} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_merging_duplicate_sketches_preserves_distinct_counts(spark, awkward_dir):
    sketches = estimates.build_monthly_distinct_sketches(
        load_readings(spark, awkward_dir)
    )
    baseline, with_duplicates = (
        estimates.estimate_distinct_counts(df).collect()
        for df in (sketches, sketches.union(sketches))
    )
    assert {(*row[:2], 2 * row.readings, *row[3:]) for row in baseline} == set(
        with_duplicates
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder, dated):
    groups = defaultdict(list)
    for row in dated:
        for counter in COUNTERS:
            if row[counter] is not None:
                groups[row["category_id"], row["trending_date"].year, counter].append(
                    row[counter]
                )
    quantiles = jobs.approx_counter_quantiles(spark, folder).collect()
    expected_keys = [
        (*key, percentile) for key in groups for percentile in estimates.PERCENTILES
    ]
    assert Counter(row[:4] for row in quantiles) == Counter(expected_keys)
    for *key, percentile, num_readings, estimate in quantiles:
        values = sorted(groups[tuple(key)])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * num_readings + 1
        assert num_readings == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= percentile / 100 * num_readings
            <= max_rank + tolerance
        )


def test_frequent_tags_match_exact_counts(spark, folder, dated):
    readings_per_year = Counter(row["trending_date"].year for row in dated)
    tag_counts = Counter(
        (row["trending_date"].year, tag)
        for row in dated
        for tag in brute_force.tags(row["tags"])
    )
    expected = [
        (*key, n, readings_per_year[key[0]])
        for key, n in tag_counts.items()
        if n / readings_per_year[key[0]] >= 0.01
    ]
    assert expected
    actual = estimates.find_frequent_tags(load_readings(spark, folder)).collect()
    assert sorted(actual) == sorted(expected)
