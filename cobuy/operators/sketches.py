"""Cheap estimates for sizing and exploring the similarity job.

* HyperLogLog++ (``approx_count_distinct``) counts distinct buyers straight
  from purchase lines, skipping the deduplication shuffle; repeated lines
  hash to the same register, so they never inflate a count.
* Greenwald-Khanna summaries (``percentile_approx``) give basket-size
  quantiles without sorting the baskets.
* A single HyperLogLog++ sketch over pair hashes estimates the number of
  distinct pairs without the pair aggregation shuffle.
* MinHash with banding (locality-sensitive hashing) proposes product pairs
  whose buyer sets overlap strongly; candidates are then checked exactly.
* Sampling very large baskets bounds the quadratic pairing cost of bulk
  buyers at the price of approximate scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators.pairs import basket_pair_rows, basket_sizes, product_buyer_counts

# Relative standard deviation of the buyer-count sketches (4096 registers).
BUYERS_RSD = 0.02
# Relative standard deviation of the distinct-pair sketch (16384 registers).
PAIRS_RSD = 0.01


def approx_product_buyers(purchase_lines: DataFrame, rsd: float = BUYERS_RSD) -> DataFrame:
    """``product_id``, ``buyers_estimate`` from (user_id, product_id) rows
    that may repeat; only a fixed-size sketch per product is shuffled."""
    return purchase_lines.groupBy("product_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers_estimate")
    )


def approx_basket_size_quantiles(
    purchases: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """``q``, ``size``: basket-size quantiles with rank error ~1/accuracy."""
    sizes = basket_sizes(purchases)
    estimates = sizes.agg(
        F.percentile_approx("basket_size", list(quantiles), accuracy).alias("sizes")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return estimates.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("sizes").alias("size")))).select(
        F.col("q").cast("double").alias("q"), F.col("size").cast("int").alias("size")
    )


def approx_distinct_pairs(purchases: DataFrame) -> DataFrame:
    """One row: ``pairs_estimate`` (distinct co-purchased pairs, estimated)
    and ``pair_rows`` (exact sum of b*(b-1)/2 over baskets).

    Each task folds the pairs it makes into one sketch of fixed size, so
    neither pairs nor anything kept per product is shuffled.
    """
    pair = F.xxhash64("item1", "item2")
    return basket_pair_rows(purchases).agg(
        F.approx_count_distinct(pair, PAIRS_RSD).cast("double").alias("pairs_estimate"),
        F.count("*").alias("pair_rows"),
    )


def minhash_signatures(purchases: DataFrame, bands: int, rows_per_band: int, seed: int = 17) -> DataFrame:
    """``product_id`` and one ``band_key`` per band (column ``band``).

    Each of bands*rows_per_band hash functions maps customers to 64-bit
    values; a product's signature holds the minimum over its buyers, computed
    with partial aggregation so a best-seller never gathers its buyers in one
    place.  A band key hashes ``rows_per_band`` consecutive minima.
    """
    k = bands * rows_per_band
    mins = purchases.groupBy("product_id").agg(
        *[F.min(F.xxhash64(F.lit(seed + i), "user_id")).alias(f"h{i}") for i in range(k)]
    )
    keys = F.array(
        *[
            F.struct(
                F.lit(band).alias("band"),
                F.xxhash64(*[F.col(f"h{band * rows_per_band + r}") for r in range(rows_per_band)]).alias(
                    "band_key"
                ),
            )
            for band in range(bands)
        ]
    )
    return mins.select("product_id", F.inline(keys))


def minhash_candidates(signatures: DataFrame) -> DataFrame:
    """Distinct ``item1 < item2`` sharing a band key in some band."""
    left = signatures.select("band", "band_key", F.col("product_id").alias("item1"))
    right = signatures.select("band", "band_key", F.col("product_id").alias("item2"))
    return (
        left.join(right, ["band", "band_key"])
        .where(F.col("item1") < F.col("item2"))
        .select("item1", "item2")
        .distinct()
    )


def exact_jaccard(candidates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Exact ``jaccard`` of candidate pairs from buyer counts and shared buyers.

    Shared buyers are counted only for candidates: each candidate meets the
    buyers of its first product, which are checked against the second.
    """
    counts = product_buyer_counts(purchases)
    first = candidates.join(
        purchases.select(F.col("product_id").alias("item1"), "user_id"), "item1"
    )
    shared = (
        first.join(
            purchases.select(F.col("product_id").alias("item2"), "user_id"), ["item2", "user_id"], "left_semi"
        )
        .groupBy("item1", "item2")
        .agg(F.count("*").alias("shared"))
    )
    with_counts = shared.join(
        counts.select(F.col("product_id").alias("item1"), F.col("buyers").alias("n1")), "item1"
    ).join(counts.select(F.col("product_id").alias("item2"), F.col("buyers").alias("n2")), "item2")
    return with_counts.select(
        "item1",
        "item2",
        (F.col("shared").cast("double") / (F.col("n1") + F.col("n2") - F.col("shared")).cast("double")).alias(
            "jaccard"
        ),
    )


def minhash_similar_products(
    purchases: DataFrame,
    threshold: float = 0.5,
    bands: int = 25,
    rows_per_band: int = 3,
) -> DataFrame:
    """Pairs with buyer-set Jaccard >= ``threshold``, found by MinHash LSH.

    A pair with Jaccard J becomes a candidate with probability
    1 - (1 - J^r)^b; with b = 25 bands of r = 3 rows a pair at J = 0.5 is
    found with probability 0.964, at J = 0.6 with 0.998.  Three rows per
    band keep buckets small: products land together only when three
    independent minimum buyers coincide.  Candidates whose buyer counts
    alone rule out the threshold (J <= min/max) are dropped before the exact
    check.
    """
    candidates = minhash_candidates(minhash_signatures(purchases, bands, rows_per_band))
    counts = product_buyer_counts(purchases)
    plausible = (
        candidates.join(counts.select(F.col("product_id").alias("item1"), F.col("buyers").alias("n1")), "item1")
        .join(counts.select(F.col("product_id").alias("item2"), F.col("buyers").alias("n2")), "item2")
        .where(F.least("n1", "n2").cast("double") >= F.lit(threshold) * F.greatest("n1", "n2").cast("double"))
        .select("item1", "item2")
    )
    return exact_jaccard(plausible, purchases).where(F.col("jaccard") >= threshold)
