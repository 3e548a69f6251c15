from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import make_reading
from trendmill.operators import observations
from trendmill.operators.rollups import rollup
from trendmill.operators.snapshots import latest_readings
from trendmill.plans.inputs import load_readings

HISTORY = [
    make_reading("a", "2022-12-30", views=1),
    make_reading("a", "2023-01-10", views=2),
    make_reading("a", "2023-01-20", views=3),
    make_reading("a", "2023-02-05", views=4),
    make_reading("a", "2023-02-05", views=4),
    make_reading("a", "2023-02-05", views=5),
    make_reading("a", None, views=6),
    make_reading("never dated", None, views=7),
    make_reading(None, "2023-01-01", views=8),
    make_reading(None, "2023-01-02", views=9),
]


@pytest.mark.parametrize(
    "grain, views",
    [
        ("overall", [4, 4, 5, 9]),
        ("year", [1, 4, 4, 5, 9]),
        ("month", [1, 3, 4, 4, 5, 9]),
    ],
)
def test_keeps_all_rows_from_latest_day(spark, grain, views):
    snapshot = latest_readings(made_up.readings(spark, HISTORY), grain)
    assert sorted(row.views for row in snapshot.collect()) == views


def test_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="week"):
        latest_readings(made_up.readings(spark, HISTORY), "week")


def test_snapshot_is_idempotent(spark, awkward_dir):
    snapshot = latest_readings(load_readings(spark, awkward_dir))
    assert_same_rows(latest_readings(snapshot), snapshot)


def test_flag_columns_select_coarser_grain_snapshots(spark, awkward_dir):
    readings = load_readings(spark, awkward_dir)
    monthly = latest_readings(
        readings, "month", {"yearly": "year", "overall": "overall"}
    )
    for flag_col, grain in (("yearly", "year"), ("overall", "overall")):
        flagged_df = monthly.filter(flag_col).select(*readings.columns)
        assert_same_rows(flagged_df, latest_readings(readings, grain))


def test_rollup_counts_each_snapshot_row_once(spark, awkward_dir):
    snapshot = latest_readings(load_readings(spark, awkward_dir))
    totals = rollup(snapshot, ["channel_title"])
    assert totals.agg(F.sum("total_videos")).first()[0] == snapshot.count()


def test_observation_takes_all_fields_from_one_reading(spark):
    rows = [
        make_reading(views=5, likes=None, title="Z"),
        make_reading(views=5, likes=1, title="～"),
        make_reading(views=5, likes=1, title="🎈", tags="kept"),
        make_reading(views=None, likes=99),
        make_reading("#NAME?", views=99),
        make_reading(day=None, views=99),
    ]
    readings = made_up.readings(spark, rows)
    fields = ["views", "likes", "title", "tags"]
    expected = [("a", date(2023, 1, 5), 5, 1, "🎈", "kept")]
    assert observations.observations(readings, fields).collect() == expected
    assert observations.first_observations(readings, fields).collect() == expected
    assert observations.last_observations(readings, fields).collect() == expected
    assert observations.observations_with_counts(readings).first().readings == 4


@pytest.mark.parametrize(
    "fields", [["views"], ["likes", "category_id"], observations.TIE_BREAK_COLUMNS]
)
def test_field_subset_selects_same_readings(spark, awkward_dir, fields):
    readings = load_readings(spark, awkward_dir)
    subset_df = observations.observations(readings, fields)
    assert_same_rows(
        subset_df,
        observations.observations_with_counts(readings).select(*subset_df.columns),
    )
