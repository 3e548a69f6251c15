"""Top-n selection. The two variants handle ties differently and are not interchangeable:

* ``first_n`` returns exactly n rows (or all, if there are fewer) and numbers them 1 to n;
* ``top_ranked`` keeps ties, so equal rows share a rank and there can be more than n.

Both sort their input within each task. For a few large groups, ``prefilter_top_candidates`` first
drops rows that cannot reach the top n, without sorting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.operators.joins import null_safe_join, join_selected_keys
from trendmill.sources.scratch import materialize

TOP_N = 3


def first_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    n: int = TOP_N,
) -> DataFrame:
    """Return the first ``n`` sorted rows, overall or ``within`` groups, numbered by ``place``.

    Either way each task emits at most ``n`` rows per group (``TakeOrderedAndProject``, or a
    partial ``WindowGroupLimit``), so the size of a group does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    if not within:
        return df.orderBy(*order_by).limit(n).withColumn("place", row_number)
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def top_ranked(
    df: DataFrame, by: Sequence[str], within: Sequence[str], n: int = TOP_N
) -> DataFrame:
    """Return each group's rows whose rank (``place``) is at most ``n``, including ties.

    Rows are compared on the columns ``by``, descending with nulls last. The result equals
    ``rank() <= n``, but ``rank`` sends all tied rows of a group through one task and sorts whole
    rows. Here only the keys are sorted to find each group's top values, at most ``n``, and the
    matching rows are retrieved by a join, which AQE can split.

    ``df`` is read twice; materialize it first if it is expensive to compute.
    """
    keys = [*within, *by]
    top_keys = first_n(
        df.select(*keys), [F.desc_nulls_last(name) for name in by], within, n
    )
    return join_selected_keys(
        df, top_keys.groupBy(*keys).agg(F.min("place").alias("place")), keys
    )


def prefilter_top_candidates(
    df: DataFrame, score_col: str, within: Sequence[str], n: int = TOP_N
) -> DataFrame:
    """Return a materialized superset of the rows in each group's top ``n`` ranks by ``score_col``.

    Scores are hashed into ``n`` buckets, and the smallest bucket maximum is the group's threshold.
    Since ``n`` distinct scores reach the threshold, no row below it can be in the top ``n``. For
    ``n = 3`` only five or six scores pass on average. A group with an empty bucket is not filtered.

    The thresholds are materialized, so Spark knows their size and avoids shuffling ``df`` whenever
    they can be broadcast. ``df`` is read twice.
    """
    score, threshold = F.col(score_col), F.col("bar")
    bucket = F.pmod(F.hash(score), n)
    bucket_maxima = F.array(*(F.max(F.when(bucket == i, score)) for i in range(n)))
    thresholds = materialize(
        df.groupBy(*within).agg(F.sort_array(bucket_maxima)[0].alias("bar")), "bars"
    )
    candidates = null_safe_join(df, thresholds, within).filter(
        threshold.isNull() | (score >= threshold)
    )
    return materialize(candidates.drop("bar"), "shortlist")
