"""Tables updated incrementally from the feed. All jobs take a stream of raw, all-string readings.

The final results are independent of arrival order, batching and restarts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendmill.concurrency import run_concurrently
from trendmill.functions.metrics import user_interaction
from trendmill.maintenance.months import (
    MONTH_COLUMN,
    month_partition_filter,
    with_month,
)
from trendmill.maintenance.snapshot import StoredChannelTotals, StoredSnapshot
from trendmill.operators import validation
from trendmill.operators.joins import null_safe_join
from trendmill.operators.lookup import with_category
from trendmill.operators.observations import earliest_date_sort_key
from trendmill.operators.ranking import prefilter_top_candidates, top_ranked
from trendmill.operators.readings import (
    engaged_readings,
    has_valid_id_and_date,
    parse_readings,
)
from trendmill.operators.snapshots import VIDEO_DAY_KEY, latest_days
from trendmill.schemas import (
    COUNTERS,
    FEED_FIELDS,
    ENRICHED_READING_SCHEMA,
    to_ddl,
    string_fields,
)
from trendmill.session import with_defaults
from trendmill.sinks.tables import AppendTable, KeyedTable
from trendmill.sources.scratch import materialize
from trendmill.streaming.job import StreamJob, cached

# Spark's default state store keeps all state on the executor heap; RocksDB keeps it on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


class CleanFeed(StreamJob):
    """Stores valid, deduplicated, typed readings with category titles; quarantines invalid rows."""

    def __init__(self, spark: SparkSession, folder: str, lookup: DataFrame):
        super().__init__(spark, folder)
        self._lookup = lookup
        schema = f"{to_ddl(ENRICHED_READING_SCHEMA)}, {MONTH_COLUMN} string"
        self.clean = AppendTable(
            spark, f"{folder}/clean", schema, [MONTH_COLUMN], rebalance=False
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            to_ddl(string_fields(validation.QUARANTINE_COLUMNS)),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*FEED_FIELDS)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        validated_df = materialize(
            validation.validate_readings(batch_df, self._lookup), "checked-readings"
        )
        new_df = validation.select_valid_rows(validated_df).distinct()
        if self.clean.version():
            existing_df = self.clean.read().filter(
                month_partition_filter(
                    with_month(validation.select_valid_rows(validated_df))
                )
            )
            # This join order lets Spark broadcast a small batch and avoid shuffling existing rows.
            duplicates_df = null_safe_join(
                existing_df, new_df.select(*FEED_FIELDS), FEED_FIELDS, "left_semi"
            )
            flagged_df = duplicates_df.select(*FEED_FIELDS, F.lit(True).alias("known"))
            new_df = null_safe_join(new_df, flagged_df, FEED_FIELDS).filter(
                F.col("known").isNull()
            )
        run_concurrently(
            self.spark,
            lambda: self.clean.append(with_month(new_df), label),
            lambda: self.quarantine.append(validation.rejected(validated_df), label),
        )

    def read(self) -> DataFrame:
        return self.clean.read().drop(MONTH_COLUMN)


class LiveSnapshot(StreamJob):
    """Maintains each video's readings for its latest trending date, including ties."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.snapshot = StoredSnapshot(spark, f"{folder}/snapshot")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.snapshot.columns)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.snapshot.merge(parse_readings(batch_df), label)

    def read(self) -> DataFrame:
        return self.snapshot.read()


class LiveChannelTotals(StreamJob):
    """Maintains channel totals, retracting each video's superseded counters."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = StoredChannelTotals(spark, folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.totals.snapshot.columns)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.totals.merge(parse_readings(batch_df, fields=batch_df.columns), label)

    def read(self) -> DataFrame:
        return self.totals.read()


class CategoryLeaders(StreamJob):
    """Maintains each category's top three videos by user interaction, including ties.

    A new reading can lower a leader's score or change its category, so any other video may move
    up. Only the affected categories are re-ranked from the full snapshot; in all others, the
    batch's videos are ranked against the current leaderboard.
    """

    def __init__(self, spark: SparkSession, folder: str, lookup: DataFrame):
        super().__init__(spark, folder)
        self._lookup = lookup
        columns = [*VIDEO_DAY_KEY, "category_id", *COUNTERS]
        self.snapshot = StoredSnapshot(spark, f"{folder}/snapshot", columns)
        schema = (
            "category_id string, category string, place int, video_id string, "
            "trending_date date, user_interaction bigint"
        )
        self.board = AppendTable(spark, f"{folder}/board", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.snapshot.columns)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.snapshot.merge(parse_readings(batch_df, fields=batch_df.columns), label)
        if not self.board.has(label):
            candidates_df = prefilter_top_candidates(
                self._contenders(label), "user_interaction", ["category_id"]
            )
            leaders_df = top_ranked(
                candidates_df, ["user_interaction"], ["category_id"]
            )
            self.board.replace(with_category(leaders_df, self._lookup), label)

    def _contenders(self, label: str) -> DataFrame:
        def score_readings(df: DataFrame) -> DataFrame:
            score = user_interaction().alias("user_interaction")
            return df.filter(score.isNotNull()).select(
                "category_id", *VIDEO_DAY_KEY, score
            )

        merged_df = self.snapshot.table.written_by(label)
        if not self.board.version():
            return score_readings(merged_df)
        leaders_df = self.board.read().drop("category", "place")
        latest_dates_df = latest_days(merged_df).withColumnRenamed(
            "trending_date", "new_date"
        )
        is_superseded = F.col("new_date") > F.col("trending_date")
        superseded_df = null_safe_join(
            leaders_df, latest_dates_df, ["video_id"], "left_semi", is_superseded
        )
        stale_categories_df = materialize(
            superseded_df.select("category_id").distinct(), "reopened-categories"
        )
        candidates_df = leaders_df.unionByName(score_readings(merged_df))
        if stale_categories_df.isEmpty():
            return candidates_df
        rescored_df = null_safe_join(
            score_readings(self.snapshot.read()),
            stale_categories_df,
            ["category_id"],
            "left_semi",
        )
        return null_safe_join(
            candidates_df, stale_categories_df, ["category_id"], "left_anti"
        ).unionByName(rescored_df)

    def read(self) -> DataFrame:
        return self.board.read()


class CategoryWindows(StreamJob):
    """Aggregates readings, distinct videos and peak views per category in daily sliding windows.

    The distinct count is exact. Each batch's observations are stored, and a video is counted only
    in windows that do not already contain one of its previous observations.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 7):
        super().__init__(spark, folder)
        self._reach = days - 1
        self.sightings = AppendTable(
            spark,
            f"{folder}/sightings",
            "category_id string, video_id string, trending_date date",
        )
        self.windows = KeyedTable(
            spark,
            f"{folder}/windows",
            "window_start date, window_end date, category_id string, "
            "readings bigint, videos bigint, peak_views int",
            keys=["window_start", "window_end", "category_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings_df = parse_readings(stream_df).filter(
            F.col("trending_date").isNotNull()
        )
        return readings_df.select("category_id", *VIDEO_DAY_KEY, "views")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        observations_df = batch_df.groupBy("category_id", *VIDEO_DAY_KEY).agg(
            F.count("*").alias("readings"), F.max("views").alias("peak_views")
        )
        with cached(observations_df) as observations_df:
            agg_exprs = [
                F.sum("readings").alias("readings"),
                F.max("peak_views").alias("peak_views"),
            ]
            daily_df = observations_df.groupBy("category_id", "trending_date").agg(
                *agg_exprs
            )
            updates_df = (
                daily_df.withColumn(
                    "window_start", F.explode(self._starts(F.col("trending_date")))
                )
                .unionByName(
                    self._newcomers(observations_df, label), allowMissingColumns=True
                )
                .groupBy("window_start", "category_id")
                .agg(*agg_exprs, F.count("video_id").alias("videos"))
                .withColumn("window_end", F.date_add("window_start", self._reach))
            )
            run_concurrently(
                self.spark,
                lambda: self.windows.accumulate(
                    updates_df, label, maxima=["peak_views"]
                ),
                lambda: self.sightings.append(observations_df, label),
            )

    def _starts(self, date_col: Column) -> Column:
        """Return the start dates of all windows containing ``date_col``."""
        return F.array(
            *(F.date_sub(date_col, offset) for offset in range(self._reach + 1))
        )

    def _newcomers(self, observations_df: DataFrame, label: str) -> DataFrame:
        """Return the (category, video, window start) combinations first seen in this batch."""
        date_col = F.col("trending_date")
        group_keys = ["category_id", "video_id"]
        incoming_df = observations_df.filter(F.col("video_id").isNotNull()).select(
            *group_keys, date_col
        )
        history_df = self.sightings.read(before=label)
        if self.sightings.version():
            nearby_date = F.explode(
                F.sequence(
                    F.date_sub(date_col, self._reach), F.date_add(date_col, self._reach)
                )
            )
            dates_df = (
                incoming_df.select(date_col).distinct().select(nearby_date.alias("day"))
            )
            history_df = history_df.filter(
                date_col.isin(dates_df.agg(F.collect_set("day")).first()[0])
            )

        def collect_window_starts(column: str) -> Column:
            return F.flatten(F.transform(F.collect_set(column), self._starts))

        new_windows = F.array_except(
            collect_window_starts("trending_date"),
            collect_window_starts("earlier_date"),
        )
        return (
            incoming_df.unionByName(
                history_df.toDF(*group_keys, "earlier_date"), allowMissingColumns=True
            )
            .groupBy(*group_keys)
            .agg(new_windows.alias("new"))
            .select(*group_keys, F.explode_outer("new").alias("window_start"))
            .filter(F.col("window_start").isNotNull())
        )

    def read(self) -> DataFrame:
        return self.windows.read()


class EngagementAlerts(StreamJob):
    """Maintains one alert per video and engagement criterion, dated by the earliest match.

    Each alert is a running aggregate of a few bytes, so this job keeps them in Spark's state store
    and upserts those updated by each batch. A late-arriving reading with an earlier date corrects
    its alert.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "video_id string, criterion string, first_date date, ratio double"
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", schema, ["video_id", "criterion"]
        )

    def start(
        self, stream_df: DataFrame, interval_seconds: int | None = None
    ) -> StreamingQuery:
        with with_defaults(self.spark, _ROCKSDB_STATE_SETTINGS):
            return super().start(stream_df, interval_seconds)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        earliest_match = F.max(
            F.struct(
                earliest_date_sort_key(),
                "ratio",
                F.col("trending_date").alias("first_date"),
            )
        )
        return (
            engaged_readings(parse_readings(stream_df).filter(has_valid_id_and_date()))
            .groupBy(*self.alerts.keys)
            .agg(earliest_match.alias("alert"))
            .select(*self.alerts.keys, "alert.first_date", "alert.ratio")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if self.alerts.has(label):
            # The state store commits only when the batch is consumed, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.alerts.upsert(batch_df, label)

    def read(self) -> DataFrame:
        return self.alerts.read()
