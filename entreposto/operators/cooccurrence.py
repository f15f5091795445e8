"""Exact item co-occurrence counts for baskets of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from entreposto.operators.joins import lookup
from entreposto.operators.survivorship import get_top_n_per_group
from entreposto.scratch import materialize

TILE_SIZE = 128


def find_frequent_pairs(
    basket_items: DataFrame, min_count: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that co-occur in at least ``min_count`` baskets.

    ``basket_items`` holds distinct ``(basket, item)`` rows. The count is returned in ``together``.

    Two optimizations avoid a full pair expansion of baskets with more than ``tile_size`` items.
    First, each item skips up to ``min_count - 1`` of these baskets, largest first. A frequent pair
    is still generated from its smallest shared basket, and the skipped baskets are looked up
    afterwards, so a basket that holds the whole catalogue generates no pairs. Second, the rest of
    a large basket is split into tiles, and the tile pairs are distributed across tasks.
    """
    large_baskets = (
        basket_items.groupBy("basket").count().filter(col("count") > tile_size)
    )
    large_basket_items = materialize(
        lookup(basket_items, large_baskets, "basket", "inner")
    )
    largest_first = [desc("count"), col("basket")]
    skipped = materialize(
        get_top_n_per_group(
            large_basket_items, ["item"], largest_first, min_count - 1, "rank"
        )
    )

    def with_skip_counts(rows: DataFrame) -> DataFrame:
        skip_counts = skipped.groupBy("item").agg(F.max("rank").alias("skips"))
        return lookup(rows.select("basket", "item"), skip_counts, "item").fillna(
            {"skips": 0}
        )

    small_basket_items = with_skip_counts(
        lookup(
            basket_items,
            large_basket_items.select("basket").distinct(),
            "basket",
            "left_anti",
        )
    )
    tiled = _tile_baskets(
        with_skip_counts(
            large_basket_items.join(skipped, ["basket", "item"], "left_anti")
        ),
        tile_size,
    )
    single_tile = small_basket_items.withColumns({"tile": lit(0), "partner": lit(0)})
    candidate_pairs = _count_pairs(single_tile.unionByName(tiled), min_count)
    pair_counts = _add_skipped_basket_counts(
        candidate_pairs, skipped, large_basket_items, min_count
    )
    return pair_counts.filter(col("together") >= min_count)


def _tile_baskets(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Hash each item to a ``tile`` of its basket and replicate it for every ``partner`` tile."""
    num_tiles = ceil(col("count") / tile_size).cast("int")
    return lookup(
        basket_items, basket_items.groupBy("basket").count(), "basket", "inner"
    ).select(
        "basket",
        "item",
        "skips",
        pmod(F.hash("item"), num_tiles).alias("tile"),
        explode(sequence(lit(0), num_tiles - 1)).alias("partner"),
    )


def _count_pairs(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Count co-occurrences as ``met``, pruning pairs that cannot reach ``min_count``.

    The bound allows for skipped baskets: an item with fewer ``skips`` than the limit appears in
    only that many large baskets.
    """
    low = least("tile", "partner")
    high = greatest("tile", "partner")

    def collect_tile_items(tile: Column) -> Column:
        return collect_list(when(col("tile") == tile, struct("item", "skips")))

    tile_pairs = basket_items.groupBy(
        "basket", low.alias("low"), high.alias("high")
    ).agg(
        collect_tile_items(low).alias("left"), collect_tile_items(high).alias("right")
    )
    left_item = col("one.item")
    right_item = col("other.item")
    return (
        tile_pairs.withColumn("one", explode("left"))
        .withColumn("other", explode("right"))
        .filter((col("low") != col("high")) | (left_item < right_item))
        .groupBy(
            least(left_item, right_item).alias("item_a"),
            greatest(left_item, right_item).alias("item_b"),
        )
        .agg(
            count("*").alias("met"),
            F.max(least("one.skips", "other.skips")).alias("skips"),
        )
        .filter(col("met") + col("skips") >= min_count)
    )


def _add_skipped_basket_counts(
    pairs: DataFrame, skipped: DataFrame, large_basket_items: DataFrame, min_count: int
) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but were skipped by either."""
    skipped_by_item = skipped.groupBy("item").agg(collect_list("basket"))
    for side in "ab":
        pairs = lookup(
            pairs,
            skipped_by_item.toDF(f"item_{side}", f"skipped_{side}"),
            f"item_{side}",
        )
    skipped_a, skipped_b = (coalesce(f"skipped_{side}", array()) for side in "ab")
    skipped_baskets = array_union(skipped_a, skipped_b)
    probes = (
        pairs.filter(col("met") + size(skipped_baskets) >= min_count)
        .withColumn("basket", explode_outer(skipped_baskets))
        .select(
            "item_a",
            "item_b",
            "met",
            "basket",
            when(array_contains(skipped_a, col("basket")), col("item_b"))
            .otherwise(col("item_a"))
            .alias("item"),
        )
    )
    return (
        lookup(probes, large_basket_items, ["basket", "item"])
        .groupBy("item_a", "item_b")
        .agg((F.max("met") + count("count")).alias("together"))
    )
