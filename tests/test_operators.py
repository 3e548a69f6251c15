"""Test the generic operators against naive reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_same_rows, physical_plan
from trendmill.operators import distribution
from trendmill.operators.components import connected_components
from trendmill.operators.joins import null_safe_join, join_selected_keys
from trendmill.operators.lookup import (
    DuplicateCategoryError,
    prepare_lookup,
    with_category,
)
from trendmill.operators.pairs import frequent_pairs
from trendmill.operators.ranking import first_n, prefilter_top_candidates, top_ranked


@pytest.fixture(scope="module")
def scores() -> list[tuple]:
    rng = random.Random(7)
    values = [None, -(2**31), -70_000, -1, 0, 1, 65_535, 65_536, 2**31 - 1]
    rows = [(n, rng.choice(["x", "y", None]), rng.choice(values)) for n in range(40)]
    rows += [(n, "wide", rng.randrange(400_000)) for n in range(40, 240)]
    return [*rows, (240, "single", 3), (241, "nothing", None)]


@pytest.fixture(scope="module")
def score_frame(spark, scores):
    return spark.createDataFrame(scores, "id int, team string, score int")


def test_top_ranked_matches_window_rank(score_frame):
    rank = F.rank().over(Window.partitionBy("team").orderBy(F.desc_nulls_last("score")))
    expected = score_frame.withColumn("place", rank).filter("place <= 3")
    assert_same_rows(top_ranked(score_frame, ["score"], ["team"]), expected)


@pytest.mark.parametrize("n", [1, 3, 8])
def test_prefilter_preserves_top_n_rows(score_frame, n):
    candidates_df = prefilter_top_candidates(score_frame, "score", ["team"], n)
    assert candidates_df.count() < score_frame.count()
    ranked_dfs = [
        top_ranked(df, ["score", "id"], ["team"], n)
        for df in (candidates_df, score_frame)
    ]
    assert_same_rows(*ranked_dfs)


def test_first_n_returns_exactly_n_rows_despite_ties(score_frame, scores):
    top_df = first_n(score_frame, [F.desc_nulls_last("score"), "id"], n=2)
    tied_rows = [row for row in scores if row[2] == 2**31 - 1]
    assert len(tied_rows) > 2
    assert top_df.collect() == [(*tied_rows[0], 1), (*tied_rows[1], 2)]


def test_cumulative_value_counts_reports_smaller_and_equal_counts(score_frame, scores):
    scores_by_team = defaultdict(list)
    for _, team, score in scores:
        scores_by_team[team].append(score)
    expected = [
        (
            team,
            score,
            count,
            sum(_less_than_nulls_first(other, score) for other in values),
            len(values),
        )
        for team, values in scores_by_team.items()
        for score, count in Counter(values).items()
    ]
    assert_same_rows(
        distribution.cumulative_value_counts(score_frame, ["team"], "score"), expected
    )


def _less_than_nulls_first(a, b) -> bool:
    return b is not None and (a is None or a < b)


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.9, 1.0])
def test_percentile_interpolation_matches_numpy(score_frame, scores, fraction):
    non_null_df = score_frame.filter("score IS NOT NULL")
    counts_df = distribution.cumulative_value_counts(non_null_df, ["team"], "score")
    percentiles_df = counts_df.groupBy("team").agg(
        distribution.percentile("score", fraction)
    )
    for team, value in percentiles_df.collect():
        values = [
            score
            for _, row_team, score in scores
            if row_team == team and score is not None
        ]
        assert value == pytest.approx(np.quantile(values, fraction))


def test_running_totals_continue_across_partitions(score_frame, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = score_frame.withColumn("weight", (F.col("id") % 7).cast("long"))
    team_window = Window.partitionBy("team")
    expected = df.withColumns(
        {
            "before": F.sum("weight").over(team_window.orderBy("id")) - F.col("weight"),
            "total": F.sum("weight").over(team_window),
        }
    )
    assert_same_rows(
        distribution.with_running_total(df, ["team"], ["id"], "weight"), expected
    )


def test_null_safe_joins_match_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "key string, x int")
    right = spark.createDataFrame([(None, 3), ("", 4)], "key string, y int")
    expected = [(None, 1, 3), ("a", 2, None), ("", None, 4)]
    assert_same_rows(null_safe_join(left, right, ["key"], "full"), expected)
    assert_same_rows(join_selected_keys(left, right, ["key"]), expected[:1])


@pytest.mark.parametrize("min_support, piece_items", [(3, 256), (3, 4), (2, 4), (1, 4)])
def test_frequent_pairs_are_exact_with_large_baskets(spark, min_support, piece_items):
    rng = random.Random(8)
    baskets = [
        rng.sample(range(24), rng.choice([1, 2, 3, 4, 5, 9, 20])) for _ in range(22)
    ]
    baskets += [*baskets[:6], list(range(30)), list(range(12, 40))]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_support
    ]
    df = spark.createDataFrame(rows, "basket long, item long")
    assert_same_rows(
        frequent_pairs(df, "basket", "item", min_support, piece_items), expected
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(60)]
    star = [("star", f"star{n}") for n in range(30)]
    cycle = [(f"ring{n}", f"ring{(n + 1) % 3}") for n in range(3)]
    edges = [*chain, *star, *cycle, *star, ("alone", "alone")]
    nodes_by_component = defaultdict(set)
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    for node, component in components_df.select("node", "component").collect():
        nodes_by_component[component].add(node)
    expected = [
        {node for edge in subgraph for node in edge}
        for subgraph in (cycle, star, chain)
    ]
    assert sorted(nodes_by_component.values(), key=len) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_prepare_lookup_rejects_duplicate_category_id(spark):
    lookup = made_up.make_df(
        spark, "category_titles", [*made_up.LOOKUP, made_up.LOOKUP[2]]
    )
    with pytest.raises(DuplicateCategoryError, match="'10'"):
        prepare_lookup(lookup)


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, settings, limit, join):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup = prepare_lookup(
        made_up.make_df(spark, "category_titles", made_up.LOOKUP), limit
    )
    ids_df = spark.createDataFrame([("1",), ("01",), (None,)], "category_id string")
    enriched_df = with_category(ids_df, lookup)
    assert join in physical_plan(enriched_df)
    assert_same_rows(enriched_df, [("1", "Sketches"), ("01", None), (None, None)])
