"""Anomaly detection for counter values that parse correctly but are implausible.

Validation checks each value in isolation, so a one-day spike to two billion passes and tops the
reports. These checks compare a counter with adjacent observations and other counters in its row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.operators.observations import observations, video_window
from trendmill.operators.snapshots import VIDEO_DAY_KEY
from trendmill.schemas import COUNTERS

SPIKE_FACTOR = 10
# Avoid false positives on small totals, which can legitimately multiply overnight.
SPIKE_FLOOR = 1000


def detect_counter_anomalies(
    readings: DataFrame, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return one row per observation and anomalous counter. ``finding`` is the first matching rule:

    * ``negative``: the total is below zero;
    * ``spike``: it exceeds both ``SPIKE_FLOOR`` and ``spike_factor`` times the previous and next
      positive totals (the nearest one or two at either end of the time series);
    * ``over_views``: likes, dislikes or comments exceed a view count that is not itself anomalous;
    * ``fall``: it is below the last total that passed the rules above, despite being cumulative.
    """
    df = observations(readings, COUNTERS)
    valid_views = F.lit(None)
    for counter in COUNTERS:
        df = _with_anomaly_flag(df, counter, valid_views, spike_factor)
        valid_views = F.when(F.col("views_finding").isNull(), F.col("views"))
    findings = df.select(
        *VIDEO_DAY_KEY,
        F.array(*map(_anomaly_context_struct, COUNTERS)).alias("counters"),
    )
    return findings.select(*VIDEO_DAY_KEY, F.inline("counters")).filter(
        F.col("finding").isNotNull()
    )


def _with_anomaly_flag(
    df: DataFrame, counter: str, upper_bound: Column, spike_factor: float
) -> DataFrame:
    def get_neighbour(
        window_func: str, offset: int, condition: str = f"{counter} > 0"
    ) -> Column:
        shift_sql = (
            f"{window_func}(if({condition}, {counter}, NULL), {offset}) IGNORE NULLS"
        )
        return F.expr(
            f"{shift_sql} OVER (PARTITION BY video_id ORDER BY trending_date)"
        )

    total = F.col(counter)
    finding_col = f"{counter}_finding"
    baseline = F.greatest(
        F.coalesce(get_neighbour("lag", 1), get_neighbour("lead", 2)),
        F.coalesce(get_neighbour("lead", 1), get_neighbour("lag", 2)),
    )
    anomaly_label = (
        F.when(total < 0, "negative")
        .when((total > SPIKE_FLOOR) & (total > baseline * float(spike_factor)), "spike")
        .when(total > upper_bound, "over_views")
    )
    decrease_label = F.when(
        total < get_neighbour("lag", 1, f"{finding_col} IS NULL"), "fall"
    )
    return df.withColumn(finding_col, anomaly_label).withColumn(
        finding_col, F.coalesce(finding_col, decrease_label)
    )


def _anomaly_context_struct(counter: str) -> Column:
    return F.struct(
        F.lit(counter).alias("counter"),
        F.col(f"{counter}_finding").alias("finding"),
        F.lag(counter).over(video_window()).alias("previous_total"),
        F.col(counter).alias("total"),
        F.lead(counter).over(video_window()).alias("next_total"),
    )
