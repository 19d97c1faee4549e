"""Mixing document sources to target weights, with DataFrame functions only.

Sources get word targets by weight; a source may be repeated, but only up to
a limit.  The total is cut into blocks of equal size, which go to sources by
Sainte-Laguë apportionment (highest quotients of target / 1, 3, 5, ...), and
each source's blocks go to its shards in the same way.  Inside a shard,
documents lie one after another in a seeded order, and the shard's quota is
read off that stream from its start, passing over it again when the quota is
larger than the stream.  Everything but the per-source tables is computed per
shard, so a source with many documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.llm.line_cleaning import WORD
from cobuy.llm.tables import written

DOCUMENTS_PER_SHARD = 4_000
# A shard gets about this many blocks at least, which bounds rounding.
BLOCKS_PER_SHARD = 64


def mixing_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    Sources sorted by code point, null last, take ``weights`` in turn and
    share ``share`` times all words.  No target exceeds ``most`` times its
    source's size; what is cut off is shared again by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sources.withColumn("weight", F.get(pattern, turn % len(weights))).withColumn(
        "ceiling", most * F.col("source_size")
    )
    # Sources reach their ceiling in the order of ceiling / weight.  ``level``
    # is the words per unit of weight if all before have reached theirs.
    by_ratio = everything.orderBy(F.col("ceiling") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("ceiling").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    total = share * F.sum("source_size").over(everything)
    levels = ranked.withColumn("level", (total - before) / weight_left)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(
        by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return levels.withColumn("level", level).select(
        "source",
        "source_size",
        "documents",
        F.coalesce(F.least("ceiling", F.col("level") * F.col("weight")), F.col("ceiling")).alias("target"),
    )


def apportion(parties: DataFrame, group: list[str], votes: str, seats: str) -> DataFrame:
    """Adds ``quota``: each party's seats by the Sainte-Laguë method.

    ``seats`` is the group's number of seats, repeated on its rows.  Seats
    that a party has for certain are counted without listing them; only the
    few quotients around the last seat are compared.
    """
    own = Window.partitionBy(*[F.col(c) for c in group]) if group else Window.partitionBy(F.lit(0))
    share = F.col(votes) / F.greatest(F.sum(votes).over(own), F.lit(1e-9))
    half = F.count("*").over(own) / 2
    bounded = parties.select(
        "*",
        F.greatest(F.floor(share * (F.col(seats) - half) - 0.5), F.lit(0)).cast("long").alias("certain"),
        F.ceil(share * (F.col(seats) + half) + 0.5).cast("long").alias("possible"),
    )
    bounded = bounded.withColumn("open_seats", F.col(seats) - F.sum("certain").over(own))
    others = [c for c in parties.columns]
    quotient = F.col(votes) / (2 * F.col("seat") + 1)
    ranked = bounded.select("*", F.explode(F.sequence("certain", "possible")).alias("seat")).withColumn(
        "place", F.row_number().over(own.orderBy(quotient.desc(), *[F.asc_nulls_last(c) for c in others], "seat"))
    )
    won = F.sum(F.when((F.col("place") <= F.col("open_seats")) & (F.col(votes) > 0), 1).otherwise(0))
    return (
        ranked.groupBy(*others, "certain").agg(won.alias("won")).select(*others, (F.col("certain") + F.col("won")).alias("quota"))
    )


def same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``text_hash``
    (xxhash64 of the text), ``source``, ``size`` in words, ``source_size``,
    the source's ``target`` and ``taken``, the words taken with repeats.

    Null and wordless texts have size 0 and nothing is taken from them.
    Documents without a source form a source of their own.  The result
    depends only on the rows and the seed, not on their order.
    """
    sizes = written(
        docs.select(
            "doc_id",
            "source",
            F.xxhash64("text").alias("text_hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "document_sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    everything = Window.partitionBy(F.lit(0))
    targets = mixing_targets(totals, weights, share, most)
    shards = F.ceil(F.col("documents") / DOCUMENTS_PER_SHARD)
    smallest = F.min(F.when(F.col("target") > 0, F.col("target") / shards)).over(everything)
    targets = targets.withColumn(
        "block", F.greatest(F.floor(F.coalesce(smallest, F.lit(1.0)) / BLOCKS_PER_SHARD), F.lit(1)).cast("long")
    ).withColumn("blocks", F.round(F.sum("target").over(everything) / F.col("block")).cast("long"))
    sources = written(apportion(targets, [], "target", "blocks"), "source_quotas").withColumnRenamed("quota", "source_blocks")

    placed = sizes.alias("d").join(sources.alias("s"), same(F.col("d.source"), F.col("s.source")))
    order = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    placed = placed.select(
        "doc_id", "text_hash", "d.source", "size", "source_size", "target", "block", "source_blocks",
        order.alias("order"), F.pmod(order, shards).alias("shard"),
    )
    shard_sizes = placed.groupBy("source", "shard", "source_blocks", "block").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(shard_sizes, ["source"], "shard_size", "source_blocks").select(
        F.col("source").alias("quota_source"), F.col("shard").alias("quota_shard"), "shard_size",
        F.least(F.col("quota") * F.col("block"), (most * F.col("shard_size")).cast("long")).alias("words"),
    )
    joined = placed.join(quotas, same(F.col("source"), F.col("quota_source")) & (F.col("shard") == F.col("quota_shard")))
    stream = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "text_hash")
    end = F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0))
    passes = F.floor(F.col("words") / F.greatest("shard_size", F.lit(1)))
    rest = F.col("words") - passes * F.col("shard_size")
    partly = F.greatest(F.least(end, rest) - (end - F.col("size")), F.lit(0))
    return joined.select(
        "doc_id", "text_hash", "source", "size", "source_size", "target",
        (passes * F.col("size") + partly).cast("long").alias("taken"),
    )


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: whole documents, each as often as ``mix_sources`` takes it.

    A document that is taken in part counts from half of its words on.  Rows
    with the same id, text and source share their copies evenly; copies that
    do not divide fall to one of them.
    """
    plan = mix_sources(docs, **options).where("size > 0").groupBy("doc_id", "text_hash", "source").agg(
        F.floor(F.sum("taken") / F.first("size") + 0.5).cast("int").alias("copies"), F.count("*").cast("int").alias("rows")
    )
    plan = written(
        plan.where("copies > 0").select(
            F.struct("doc_id", "text_hash", "source").alias("key"),
            F.floor(F.col("copies") / F.col("rows")).cast("int").alias("each"),
            (F.col("copies") % F.col("rows")).alias("left"),
        ),
        "document_copies",
    )
    rows = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash"), "source").alias("row_key"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    )

    def planned(copies: str) -> DataFrame:
        return rows.join(plan.where(F.col(copies) > 0).select("key", F.col(copies).alias("copies")), same(F.col("row_key"), F.col("key")))

    taken = planned("each").select("row", "copies")
    if not plan.where("left > 0").isEmpty():  # only where rows repeat
        taken = taken.unionAll(planned("left").groupBy("key").agg(F.first("row").alias("row"), F.first("copies").alias("copies")).drop("key"))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
