"""Top-N related products per product.

Each scored pair (item1 < item2) counts in both directions.  A product's
recommendations are its N partners of highest similarity, ties broken by the
smaller partner id, so the result is deterministic.  Ranking is a
``row_number`` window filtered to N; Spark plans it with a partial group
limit before the shuffle, so at most N rows per product and map task move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TOP_N = 5

RECOMMENDATION_COLUMNS = ["itemMain", "itemRelated", "similarity"]


def both_directions(scores: DataFrame, *also: str) -> DataFrame:
    """Every pair as (itemMain, itemRelated, similarity) both ways, in one pass.

    The columns named by ``also`` are kept in front.
    """
    return scores.select(
        *also,
        F.inline(
            F.array(
                F.struct(
                    F.col("item1").alias("itemMain"),
                    F.col("item2").alias("itemRelated"),
                    F.col("similarity"),
                ),
                F.struct(
                    F.col("item2").alias("itemMain"),
                    F.col("item1").alias("itemRelated"),
                    F.col("similarity"),
                ),
            )
        ),
    )


def rank_within(
    df: DataFrame,
    key: str | list[str],
    score: str,
    tiebreak: str,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keeps the ``n`` rows of highest ``score`` per ``key``, ranked 1..n.

    Ties go to the smaller ``tiebreak``.  Rows with a NULL score sort last.
    """
    window = Window.partitionBy(key).orderBy(F.col(score).desc_nulls_last(), F.col(tiebreak).asc())
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)


def top_n_forward(scores: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Best ``n`` partners with a larger id, per product."""
    directed = scores.select(
        F.col("item1").alias("itemMain"), F.col("item2").alias("itemRelated"), "similarity"
    )
    return rank_within(directed, "itemMain", "similarity", "itemRelated", n).select(
        *RECOMMENDATION_COLUMNS
    )


def top_n_reverse(scores: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Best ``n`` partners with a smaller id, per product."""
    directed = scores.select(
        F.col("item2").alias("itemMain"), F.col("item1").alias("itemRelated"), "similarity"
    )
    return rank_within(directed, "itemMain", "similarity", "itemRelated", n).select(
        *RECOMMENDATION_COLUMNS
    )


def directed_candidates(scores: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Union of the forward and reverse best-``n`` lists."""
    return top_n_forward(scores, n).unionByName(top_n_reverse(scores, n))


def top_n_items(scores: DataFrame, n: int = DEFAULT_TOP_N, with_rank: bool = False) -> DataFrame:
    """Each product's ``n`` best partners over both directions.

    Equal to taking the ``n`` best of ``directed_candidates``, computed with a
    single window over both directions.
    """
    ranked = rank_within(both_directions(scores), "itemMain", "similarity", "itemRelated", n)
    columns = RECOMMENDATION_COLUMNS + (["rank"] if with_rank else [])
    return ranked.select(*columns)


def related_lists(recommendations: DataFrame) -> DataFrame:
    """``itemMain``, ``related``: its recommended ids ascending, without repeats.

    Each list holds at most N ids, so collecting it is bounded.
    """
    return recommendations.groupBy("itemMain").agg(
        F.sort_array(F.collect_set("itemRelated")).alias("related")
    )
