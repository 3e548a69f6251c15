"""Frequent pair mining: exact support counts for items that co-occur in many baskets.

Three optimizations avoid enumerating all pairs of every basket:

* an infrequent item cannot be in a frequent pair, so it is pruned first;
* identical baskets are deduplicated and weighted by their count;
* a pair with support *s* still occurs when any *s* - 1 baskets are excluded. So candidate
  generation skips an item's longest baskets, which are only probed for the candidates generated
  from its other baskets.

The remaining long baskets are split into chunks, so no single task expands an entire long basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.operators.ranking import first_n
from trendmill.sources.scratch import materialize

ITEMS_PER_CHUNK = 256


def frequent_pairs(
    basket_items: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: int,
    chunk_size: int = ITEMS_PER_CHUNK,
) -> DataFrame:
    """Find the item pairs ``a < b`` that co-occur in at least ``min_support`` baskets.

    ``basket_items`` must be materialized, with one row per basket and item. Returns ``a``, ``b``,
    the pair's ``support``, and the per-item ``support_a`` and ``support_b``. A basket counts as
    long if it has more than ``chunk_size`` frequent items.
    """
    frequent_items = (
        basket_items.groupBy(item_col).count().filter(F.col("count") >= min_support)
    )
    frequent_items = materialize(frequent_items, "frequent-items")
    baskets = materialize(
        basket_items.join(frequent_items, item_col)
        .groupBy(basket_col)
        .agg(F.sort_array(F.collect_list(item_col)).alias("items"))
        .groupBy("items")
        .agg(F.min(basket_col).alias("basket"), F.count("*").alias("copies"))
        .withColumn("size", F.size("items")),
        "baskets",
    )
    long_baskets = baskets.filter(F.col("size") > chunk_size)
    short_basket_pairs = _generate_short_basket_pairs(
        baskets.filter(F.col("size") <= chunk_size)
    )
    if long_baskets.isEmpty():
        pairs = _sum_support(short_basket_pairs)
    else:
        pairs = _count_support_with_long_baskets(
            short_basket_pairs, long_baskets, min_support, chunk_size
        )
    pairs = pairs.filter(F.col("support") >= min_support)
    for side in ("a", "b"):
        pairs = pairs.join(frequent_items.toDF(side, f"support_{side}"), side)
    return pairs.select("a", "b", "support", "support_a", "support_b")


def _sum_support(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("copies").alias("support"))


def _generate_short_basket_pairs(baskets: DataFrame) -> DataFrame:
    """Generate all pairs in each short basket, averaging under half the chunk size per item."""
    exploded = baskets.select("*", F.posexplode("items").alias("position", "a"))
    following_items = F.slice("items", F.col("position") + 2, F.col("size"))
    return exploded.select("a", F.explode(following_items).alias("b"), "copies")


def _count_support_with_long_baskets(
    short_basket_pairs: DataFrame,
    long_baskets: DataFrame,
    min_support: int,
    chunk_size: int,
) -> DataFrame:
    """Count the support of ``short_basket_pairs`` and of any other pair that could be frequent."""
    basket_items = long_baskets.select(
        "basket", "copies", "size", F.posexplode("items").alias("position", "a")
    )
    basket_items = basket_items.withColumn(
        "piece", F.floor(F.col("position") / chunk_size)
    )
    longest_first = [F.desc("size"), "basket"]
    skipped_baskets = first_n(
        basket_items.filter("copies = 1"), longest_first, ["a"], n=min_support - 1
    )
    skipped_baskets = materialize(
        skipped_baskets.select("a", "basket"), "spared-baskets"
    )

    chunks = basket_items.groupBy("basket", "piece").agg(
        F.collect_list("a").alias("partners")
    )
    last_chunk = F.floor((F.col("size") - 1) / chunk_size)
    long_basket_pairs = (
        basket_items.join(skipped_baskets, ["a", "basket"], "left_anti")
        .withColumn("piece", F.explode(F.sequence("piece", last_chunk)))
        .repartition("basket", "piece")
        .join(chunks, ["basket", "piece"])
        .select("a", F.explode("partners").alias("b"), "copies")
        .filter(F.col("a") < F.col("b"))
    )
    candidates = materialize(
        _sum_support(short_basket_pairs.unionByName(long_basket_pairs)),
        "candidate-pairs",
    )
    skipped_matches = candidates.join(skipped_baskets, "a").join(
        basket_items.select("basket", F.col("a").alias("b")),
        ["basket", "b"],
        "left_semi",
    )
    return _sum_support(
        candidates.withColumnRenamed("support", "copies").unionByName(
            skipped_matches.select("a", "b", F.lit(1).alias("copies"))
        )
    )
