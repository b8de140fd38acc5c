"""Exact mining of frequent pairs and triples that scales even when a few baskets contain nearly every item."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.operators.joins import skew_aware_join
from grantlens.operators.ranking import top_n_per_group
from grantlens.operators.staging import Staged, checkpoint, stage


def frequent_itemsets(
    df: DataFrame, basket_cols: Sequence[str], item_col: str, min_support: int
) -> DataFrame:
    """Return the itemsets of size two or three that occur in at least ``min_support`` baskets.

    The result has the sorted ``items``, their ``support``, and ``largest``, the highest support of any
    single item in the set. ``df`` must have no duplicate rows and is read several times.

    A large basket would generate millions of candidates, nearly all of them infrequent. But a frequent
    itemset must occur outside the ``min_support - 1`` largest baskets of each of its items, so those
    baskets, the item's ``tail``, are excluded from candidate generation. Items are ordered by where their
    tail begins, so any uncounted occurrences of an itemset are in the tail of its first item and are
    added by a later lookup. Candidate triples are generated only from frequent pairs.
    """
    if min_support < 1:
        raise ValueError(f"the minimum support must be positive, got {min_support}")
    basket_items = _frequent_basket_items(
        df.selectExpr(*basket_cols, f"{item_col} AS item"), basket_cols, min_support
    )
    largest_baskets = top_n_per_group(
        basket_items.frame,
        ["item"],
        [F.desc("width"), F.desc("basket_no")],
        min_support,
        "place",
    )
    tails = stage(
        largest_baskets.groupBy("item").agg(
            F.expr("min(struct(width, basket_no)) AS last_of_head"),
            F.expr(
                f"collect_list(basket_no) FILTER (WHERE place < {min_support}) AS tail"
            ),
        )
    )
    heads = stage(
        skew_aware_join(
            basket_items.frame, tails.narrowed("item", "last_of_head"), ["item"]
        )
        .filter("struct(width, basket_no) <= last_of_head")
        .selectExpr("basket_no", "struct(last_of_head, item, baskets) AS a")
    )

    candidate_pairs = skew_aware_join(
        heads.frame, heads.narrowed("basket_no", "a AS b"), ["basket_no"]
    ).filter("a < b")
    pairs = stage(
        _count_support(candidate_pairs, ["a", "b"], basket_items, tails, min_support)
    )
    prefixes = stage(candidate_pairs.join(pairs.hinted, ["a", "b"], "semi"))
    candidate_triples = skew_aware_join(
        prefixes.frame,
        prefixes.narrowed("basket_no", "a", "b AS c"),
        ["basket_no", "a"],
    )
    triples = _count_support(
        candidate_triples.filter("b < c"),
        ["a", "b", "c"],
        basket_items,
        tails,
        min_support,
    )
    return _format_itemsets(pairs.frame, ["a", "b"]).unionByName(
        _format_itemsets(triples, ["a", "b", "c"])
    )


def _frequent_basket_items(
    df: DataFrame, basket_cols: Sequence[str], min_support: int
) -> Staged:
    frequent_items = stage(
        df.groupBy("item")
        .agg(F.expr("count(*) AS baskets"))
        .filter(f"baskets >= {min_support}")
    )
    filtered = skew_aware_join(df, frequent_items, ["item"])
    basket_sizes = stage(
        filtered.groupBy(*basket_cols)
        .agg(F.expr("count(*) AS width"))
        .selectExpr("*", "monotonically_increasing_id() AS basket_no")
    )
    return stage(
        skew_aware_join(filtered, basket_sizes, basket_cols).select(
            "basket_no", "width", "item", "baskets"
        )
    )


def _count_support(
    candidates: DataFrame,
    item_cols: list[str],
    basket_items: Staged,
    tails: Staged,
    min_support: int,
) -> DataFrame:
    partial_counts = checkpoint(
        candidates.groupBy(*item_cols).agg(F.expr("count(*) AS support"))
    )
    tail_matches = skew_aware_join(
        partial_counts.selectExpr(*item_cols, "a.item AS item"), tails, ["item"]
    ).selectExpr(*item_cols, "explode(tail) AS basket_no")
    for item_col in item_cols[1:]:
        tail_matches = tail_matches.selectExpr(
            *item_cols, "basket_no", f"{item_col}.item AS item"
        )
        tail_matches = tail_matches.join(
            basket_items.hinted, ["basket_no", "item"], "semi"
        )
    return (
        partial_counts.unionByName(tail_matches.selectExpr(*item_cols, "1L AS support"))
        .groupBy(*item_cols)
        .agg(F.expr("sum(support) AS support"))
        .filter(f"support >= {min_support}")
    )


def _format_itemsets(itemsets: DataFrame, item_cols: list[str]) -> DataFrame:
    return itemsets.selectExpr(
        f"sort_array(array({', '.join(f'{item_col}.item' for item_col in item_cols)})) AS items",
        "support",
        f"greatest({', '.join(f'{item_col}.baskets' for item_col in item_cols)}) AS largest",
    )
