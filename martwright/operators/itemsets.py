"""Exact, level-wise frequent itemset mining.

Small baskets enumerate their subsets, extending only those found to be frequent. Large baskets have too many
subsets to enumerate, so they are only checked against candidates: itemsets with enough support in small baskets
for the large ones to make up the difference, and itemsets that may be frequent in the large baskets alone.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup, skew_join, union_all
from martwright.operators.sequences import number_rows
from martwright.sources.scratch import materialize

# Maximum basket size for which subsets are enumerated directly.
SMALL_BASKET_MAX_ITEMS = 32


def _item_columns(size: int) -> list[str]:
    """Return the names of the columns that hold an itemset's item codes, in ascending order."""
    return [f"code_{i}" for i in range(size)]


def _extend_subsets(subsets: DataFrame, item_col: str) -> DataFrame:
    """Extend each subset by one item, producing a row for each remaining basket item in `rest`."""
    extended = subsets.select("*", F.posexplode("rest").alias("position", item_col))
    return extended.withColumn(
        "rest", F.slice("rest", F.col("position") + 2, F.size("rest"))
    ).drop("position")


def _find_large_basket_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Find the item pairs that are frequent in the large baskets alone.

    Both items must be frequent there too, so each accounts for at least `min_support` rows. When support is a
    fraction of all baskets, the number of such items, and hence of pairs per basket, does not grow with the data.
    """
    first_col, second_col = _item_columns(2)
    frequent = basket_items.where(F.col("in_large") >= min_support).select(
        "basket", F.col("code").alias(first_col)
    )
    pairs = skew_join(
        frequent,
        frequent.withColumnRenamed(first_col, second_col),
        ["basket"],
        where=F.col(first_col) < F.col(second_col),
    )
    return (
        pairs.groupBy(first_col, second_col)
        .count()
        .where(F.col("count") >= min_support)
        .drop("count")
    )


def _generate_candidates(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate Apriori candidates: itemsets of `size` whose subsets of `size - 1` are all in `itemsets`."""
    item_cols = _item_columns(size)
    itemsets = itemsets.select(*item_cols[:-1])
    candidates = skew_join(itemsets, itemsets.toDF(*item_cols[1:]), item_cols[1:-1])
    for omitted_col in item_cols[1:-1]:
        subset_cols = [item_col for item_col in item_cols if item_col != omitted_col]
        candidates = candidates.join(
            itemsets.toDF(*subset_cols), subset_cols, "left_semi"
        )
    return candidates


def _add_large_basket_counts(
    candidates: DataFrame, basket_items: DataFrame, size: int
) -> DataFrame:
    """Add each candidate's support count in large baskets (`large`) and in all baskets (`baskets`).

    Joins on the candidate's first (rarest) item, then semi-joins on each remaining item.
    """
    first_col, *other_cols = item_cols = _item_columns(size)
    basket_codes = basket_items.select("basket", "code")
    matches = skew_join(
        candidates.select(*item_cols),
        basket_codes.toDF("basket", first_col),
        [first_col],
    )
    for item_col in other_cols:
        matches = skew_join(
            matches,
            basket_codes.toDF("basket", item_col),
            ["basket", item_col],
            "left_semi",
        )
    counts = candidates.join(
        matches.groupBy(*item_cols).agg(F.count("*").alias("large")), item_cols, "left"
    ).fillna(0)
    return counts.select(
        *item_cols, "large", (F.col("small") + F.col("large")).alias("baskets")
    )


def _iter_frequent_levels(
    df: DataFrame, items: DataFrame, min_support: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets (`codes`) and their support counts (`baskets`) for sizes 2 to `max_size`."""
    large_basket_items = df.where(F.col("is_large"))
    small_baskets = (
        df.where(~F.col("is_large"))
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("code")).alias("rest"))
    )
    subsets = _extend_subsets(
        materialize(small_baskets.where(F.size("rest") > 1).select("rest")), "code_0"
    )
    large_only = _find_large_basket_pairs(large_basket_items, min_support)
    for size in range(2, max_size + 1):
        item_cols = _item_columns(size)
        subsets = _extend_subsets(subsets, item_cols[-1])
        itemsets = subsets.select(*item_cols, F.lit(1).alias("small")).unionByName(
            large_only.withColumn("small", F.lit(0))
        )
        small_counts = itemsets.groupBy(*item_cols).agg(F.sum("small").alias("small"))
        support_bounds = lookup(
            small_counts, items.selectExpr("code AS code_0", "in_large"), "code_0"
        )
        candidates = materialize(
            support_bounds.where(F.col("small") + F.col("in_large") >= min_support)
        )
        totals = _add_large_basket_counts(candidates, large_basket_items, size)
        frequent = materialize(totals.where(F.col("baskets") >= min_support))
        yield frequent.select(F.array(*item_cols).alias("codes"), "baskets")

        subsets = skew_join(subsets, frequent, item_cols, "left_semi")
        large_only = _generate_candidates(
            frequent.where(F.col("large") >= min_support), size + 1
        )


def find_frequent_itemsets(
    df: DataFrame,
    min_support: Callable[[int], int],
    max_size: int,
    small_basket_limit: int = SMALL_BASKET_MAX_ITEMS,
) -> DataFrame:
    """Return frequent itemsets of size 2 to `max_size` as sorted `items`, with support count (`baskets`) and `lift`.

    Args:
        df: Distinct, non-null pairs of `basket` and `item`.
        min_support: Maps the total number of baskets to the minimum support count.
    """
    df = materialize(df)
    basket_sizes = materialize(df.groupBy("basket").count())
    basket_count = max(1, basket_sizes.count())
    min_count = max(1, min_support(basket_count))

    large_baskets = basket_sizes.where(F.col("count") > small_basket_limit).select(
        "basket", F.lit(True).alias("is_large")
    )
    df = lookup(df, large_baskets, "basket", {"is_large": False})
    items = df.groupBy("item").agg(
        F.count("*").alias("support"), F.count_if("is_large").alias("in_large")
    )
    items = number_rows(
        items.where(F.col("support") >= min_count),
        ["in_large", "support", "item"],
        "code",
    )
    basket_items = materialize(
        skew_join(df, items, ["item"]).select("basket", "is_large", "code", "in_large")
    )

    itemsets = union_all(
        _iter_frequent_levels(basket_items, items, min_count, max_size)
    )
    lift = F.col("baskets") / basket_count / F.product(F.col("support") / basket_count)
    return (
        lookup(itemsets.withColumn("code", F.explode("codes")), items, "code")
        .groupBy("codes", "baskets")
        .agg(F.sort_array(F.collect_list("item")).alias("items"), lift.alias("lift"))
        .select("items", "baskets", "lift")
    )
