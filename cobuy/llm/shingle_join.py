"""Near-duplicate documents: a similarity join on sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold; documents connected by links form a group.  The join is exact
(up to collisions of 64-bit hashes) and never lists the pairs of a group:

1. Every document's shingles are hashed.  Documents with equal sets collapse
   to one node, so exact copies cost nothing further.
2. Shingles get one order for all documents, with those that very many texts
   share at the end.  Linked sets have a shingle in common among the first
   few of each (prefix filtering), so those serve as keys.
3. Shingles hashed to 64 groups give each node a vector of counts.  The sum of
   coordinate-wise minima bounds the overlap of two nodes.  It rules out most
   pairs, so only nodes that may still link get their shingle sets stored.
4. Every node is compared with the smallest node of each of its keys.  Nodes
   that link to the same one are already one group.
5. A key with several such groups left may hide further links.  If it has few
   nodes, they are compared directly.  Otherwise connected keys form a
   *family*, whose members are compared in blocks of similar size: count
   vectors are packed into the leaves of an R-tree, and the same bound rules
   out pairs of leaves, then of members.  Where few pairs are left, they are
   verified one by one; otherwise whole blocks of shingle sets are compared.

Large families are spread over several tasks, block pair by block pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.llm.line_cleaning import WORD
from cobuy.llm.tables import Shared, WorkTables, written
from cobuy.llm.words import find_words, mix, sequence_hashes, text_groups
from cobuy.operators.graph import connected_components

# Shingles found this often among a few million count as common, and so many of
# the most common are put last.  Both only shape the order: any order is exact.
COMMON_COUNT = 2
COMMON_SHINGLES = 1_500_000
SHINGLES_AT_ONCE = 4_000_000
COUNT_GROUPS = 64
LEAF_MEMBERS = 32
BLOCK_MEMBERS = 512
FEATURES_AT_ONCE = 4096
PAIRS_PER_SHINGLE = 1024
PAIRS_AT_ONCE = 1 << 18
# Pairs of two blocks that are verified one by one, for each member.
PAIRS_PER_MEMBER = 4
# Nodes of a key that are compared directly; more are compared in blocks.
NODES_OF_SMALL_KEY = 8


def prefix_keys(shingles: np.ndarray, common: np.ndarray, similarity: Fraction) -> np.ndarray:
    """First shingles of a sorted set, the ones in ``common`` (sorted) counting as last."""
    size = len(shingles)
    length = size - math.ceil(similarity * size) + 1 if size else 0
    if len(common) and size:
        place = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        last = common[place] == shingles
        shingles = np.concatenate([shingles[~last], shingles[last]])
    return shingles[:length]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for _, data, borders in text_groups(texts):
        found = find_words(data, borders)
        hashes = found.hashes()
        for i in range(len(borders) - 1):
            own = hashes[found.first[i] : found.first[i + 1]]
            shingles = np.sort(sequence_hashes(own, min(words, len(own)))) if len(own) else own
            yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])] if len(own) else own


def _common_shingles(words: int):
    """Shingles that occur in several of a few thousand documents, with their counts."""

    def counted(found):
        found.sort()
        # Most shingles occur once and need no count.
        found, counts = np.unique(found[1:][found[1:] == found[:-1]], return_counts=True)
        found, counts = found[counts + 1 >= COMMON_COUNT], counts[counts + 1 >= COMMON_COUNT] + 1
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One array for all sets: kept apart, they would leave the worker's memory in pieces.
        held, size = np.empty(SHINGLES_AT_ONCE, np.uint64), 0
        for batch in batches:
            for shingles in shingle_sets(batch.column("text"), words):
                if size + len(shingles) > len(held):
                    yield counted(held[:size])
                    size = 0
                    if len(shingles) > len(held):
                        held = np.empty(len(shingles), np.uint64)
                held[size : size + len(shingles)] = shingles
                size += len(shingles)
        if size:
            yield counted(held[:size])

    return run


def _signatures(words: int, similarity: Fraction, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.get()
        for batch in batches:
            sizes, sums, checks, counts, keys = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                sums.append(shingles.sum(dtype=np.uint64))
                checks.append(mix(shingles).sum(dtype=np.uint64))
                counts.append(group_counts(shingles).astype(np.int32).tobytes())
                keys.append(prefix_keys(shingles, common, similarity))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(checks, np.uint64).view(np.int64)),
                    pa.array(counts, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["doc_id", "text_hash", "n_shingles", "set_sum", "set_check", "counts", "keys"],
            )

    return run


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall into each group: the set's point in the R-tree."""
    shift = np.uint64(64 - COUNT_GROUPS.bit_length() + 1)
    return np.bincount((shingles >> shift).astype(np.int64), minlength=COUNT_GROUPS)


def stored_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Group counts of every row, from a column of their bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, COUNT_GROUPS).astype(np.int64)


def _member_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array((s.tobytes() for s in shingle_sets(batch.column("text"), words)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), sets], ["node", "shingles"])

    return run


def _enough(shared, size_a, size_b, similarity: Fraction):
    """Whether ``shared`` common elements make the similarity of two sets reach the threshold."""
    return shared * similarity.denominator >= (size_a + size_b - shared) * similarity.numerator


def _within_bound(similarity: Fraction):
    """Keeps pairs whose overlap, bounded by their group counts, allows a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = stored_counts(batch.column("counts_a")), stored_counts(batch.column("counts_b"))
            keep = _enough(np.minimum(a, b).sum(axis=1), a.sum(axis=1), b.sum(axis=1), similarity)
            yield batch.select(["a", "b", "first"]).filter(pa.array(keep))

    return run


def _verified(similarity: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True)):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                keep[i] = _enough(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), similarity)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def similar_size(similarity: Fraction) -> Column:
    """Whether ``size_a`` and ``size_b`` allow a link."""
    return F.least("size_a", "size_b") >= float(similarity) * (1 - 1e-9) * F.greatest("size_a", "size_b")


def possible_pairs(pairs: DataFrame, points: DataFrame, similarity: Fraction) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``, ``size_b``, ``first``) whose sizes and group counts allow a link."""
    return (
        pairs.join(points.toDF("a", "size_a", "counts_a"), "a")
        .where(similar_size(similarity))
        .join(points.select(F.col("node").alias("b"), F.col("counts").alias("counts_b")), "b")
        .select("a", "b", "first", "counts_a", "counts_b")
        .mapInArrow(_within_bound(similarity), "a bigint, b bigint, first boolean")
    )


def linked_pairs(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets link."""
    return (
        pairs.join(sets.toDF("b", "shingles_b"), "b")
        .join(sets.toDF("a", "shingles_a"), "a")
        .select("a", "b", "shingles_a", "shingles_b")
        .mapInArrow(_verified(similarity), "a bigint, b bigint")
    )


class CountTree:
    """Leaves of members with similar sizes, boxed by their largest group counts."""

    def __init__(self, counts: np.ndarray):
        self.sizes = counts.sum(axis=1)
        self.counts = counts
        self.order = np.argsort(self.sizes, kind="stable")
        self.starts = np.arange(0, len(counts), LEAF_MEMBERS)
        self.boxes = np.maximum.reduceat(self.counts[self.order], self.starts)
        self.smallest = self.sizes[self.order][self.starts]

    def leaf(self, k: int) -> np.ndarray:
        return self.order[self.starts[k] : self.starts[k] + LEAF_MEMBERS]


def possible_links(a: CountTree, b: CountTree, similarity: Fraction) -> np.ndarray:
    """Matrix of member pairs whose bounded overlap still allows a link."""
    found = np.zeros((len(a.sizes), len(b.sizes)), bool)
    for i in range(len(a.starts)):
        bound = np.minimum(a.boxes[i], b.boxes).sum(axis=1)
        for j in np.flatnonzero(_enough(bound, a.smallest[i], b.smallest, similarity)):
            rows, columns = a.leaf(i), b.leaf(j)
            shared = np.minimum(a.counts[rows][:, None], b.counts[columns][None]).sum(axis=2)
            found[np.ix_(rows, columns)] = _enough(shared, a.sizes[rows][:, None], b.sizes[columns][None], similarity)
    return found


def shared_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Matrix of exact intersection sizes.

    Shingles in few sets are counted pair by pair, those in many by products
    of membership matrices.
    """
    common = np.intersect1d(np.concatenate(a), np.concatenate(b))
    total = np.zeros(len(a) * len(b), np.int64)
    if not len(common):
        return total.reshape(len(a), len(b))
    sides = []
    for sets in (a, b):
        values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        place = np.minimum(np.searchsorted(common, values), len(common) - 1)
        hit = common[place] == values
        order = np.argsort(place[hit], kind="stable")
        sides.append((place[hit][order], rows[hit][order], np.bincount(place[hit], minlength=len(common))))
    (place_a, rows_a, count_a), (place_b, rows_b, count_b) = sides
    few = count_a * count_b <= PAIRS_PER_SHINGLE
    start_b = np.cumsum(count_b) - count_b
    chosen = np.flatnonzero(few[place_a])
    pairs = np.cumsum(count_b[place_a[chosen]])
    for part in np.split(chosen, np.flatnonzero(np.diff(pairs // PAIRS_AT_ONCE)) + 1):
        size = count_b[place_a[part]]
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - start_b[place_a[part]], size)
        total += np.bincount(np.repeat(rows_a[part], size) * len(b) + rows_b[at], minlength=len(total))
    total = total.reshape(len(a), len(b))
    many = np.flatnonzero(~few)
    for start in range(0, len(many), FEATURES_AT_ONCE):
        features = many[start : start + FEATURES_AT_ONCE]
        members = []
        for place, rows, count in ((place_a, rows_a, len(a)), (place_b, rows_b, len(b))):
            low, high = np.searchsorted(place, [features[0], features[-1] + 1])
            at = np.minimum(np.searchsorted(features, place[low:high]), len(features) - 1)
            hit = features[at] == place[low:high]
            side = np.zeros((count, len(features)), np.float32)
            side[rows[low:high][hit], at[hit]] = 1
            members.append(side)
        total += (members[0] @ members[1].T).astype(np.int64)
    return total


def linked_matrix(a: list[np.ndarray], b: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """Which sets of ``a`` link to which sets of ``b``."""
    possible = possible_links(*(CountTree(np.array([group_counts(s) for s in x])) for x in (a, b)), similarity)
    rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
    if len(rows):
        shared = shared_counts([a[i] for i in rows], [b[j] for j in columns])
        sizes_a, sizes_b = np.array([len(a[i]) for i in rows]), np.array([len(b[j]) for j in columns])
        possible[np.ix_(rows, columns)] &= _enough(shared, sizes_a[:, None], sizes_b[None], similarity)
    return possible


def _open_pairs(similarity: Fraction):
    """Pairs of a group's two blocks that may link and have different leaders.

    If there are many, their members are returned instead, with ``b`` null.
    """

    def run(table: pa.Table) -> pa.Table:
        nodes, leaders = table.column("node").to_numpy(), table.column("leader").to_numpy()
        left, counts = table.column("left_side").to_numpy(), stored_counts(table.column("counts"))
        rows, columns = np.flatnonzero(left), np.flatnonzero(~left)
        if not len(columns):
            columns = rows
        if not len(rows):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        possible = possible_links(CountTree(counts[rows]), CountTree(counts[columns]), similarity)
        possible &= leaders[rows][:, None] != leaders[columns][None]
        i, j = np.nonzero(possible)
        a, b = nodes[rows[i]], nodes[columns[j]]
        if len(a) > PAIRS_PER_MEMBER * len(nodes):
            members = np.union1d(a, b)
            return pa.table({"a": members, "b": pa.nulls(len(members), pa.int64())})
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return run


def _block_links(similarity: Fraction):
    """Links between the two blocks of a group, reduced to one edge per member and label."""

    def run(table: pa.Table) -> pa.Table:
        nodes, left = table.column("node").to_numpy(), table.column("left_side").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        rows, columns = np.flatnonzero(left), np.flatnonzero(~left)
        if not len(columns):
            columns = rows
        if not len(rows):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        linked = linked_matrix([sets[i] for i in rows], [sets[j] for j in columns], similarity)
        # Every row points to its first linked column, and every column to
        # the smallest row label it meets: the same groups with few edges.
        label = np.where(linked.any(axis=1), linked.argmax(axis=1), -1)
        edges = {(nodes[rows[i]], nodes[columns[j]]) for i, j in enumerate(label) if j >= 0}
        for j in np.flatnonzero(linked.any(axis=0)):
            members = np.flatnonzero(linked[:, j])
            firsts = members[np.unique(label[members], return_index=True)[1]]
            edges.update((nodes[rows[i]], nodes[columns[j]]) for i in firsts)
        edges = np.array([e for e in edges if e[0] != e[1]], np.int64).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    return run


def _by_size(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Splits families by set size, as linked sets have similar sizes.

    Sizes fall into bands whose edges grow by 1 / similarity, so linked sets
    lie in the same band or in neighbouring ones.  Each member joins the group
    of its band and that of the next; groups without members of their own band
    have nothing to add and are left out.
    """
    width = math.log(1 / similarity) if similarity < 1 else 1.0
    band = F.floor(F.log(F.col("size")) / (width * (1 + 1e-9)))
    placed = members.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("step")).withColumn(
        "family", F.xxhash64("family", band + F.col("step"))
    )
    own = placed.where("step = 0").select("family").distinct()
    return placed.join(own, "family", "left_semi").drop("step", "size")


def _numbered_blocks(members: DataFrame) -> DataFrame:
    """Splits each side of a group into blocks of about BLOCK_MEMBERS by hash."""
    sizes = members.groupBy("family", "anchored").agg(F.count("*").alias("members"))
    blocks = sizes.groupBy("family").agg(
        *[
            F.ceil(F.coalesce(F.max(F.when(side, F.col("members"))), F.lit(0)) / BLOCK_MEMBERS).alias(name)
            for side, name in ((F.col("anchored"), "anchored_blocks"), (~F.col("anchored"), "loose_blocks"))
        ]
    )
    own = F.when(F.col("anchored"), F.col("anchored_blocks")).otherwise(F.col("loose_blocks"))
    return members.join(blocks.where("loose_blocks > 0"), "family").withColumn(
        "block", F.pmod(F.xxhash64("node"), own)
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Deals the members of numbered blocks to groups, one for every two blocks to compare."""
    # Loose members meet every block of their family; a loose block is on the
    # left side once per other block, and alone when compared with itself.
    loose, others = members.where("not anchored"), members.where("anchored")
    return (
        loose.select("*", F.explode(F.sequence(F.lit(0), F.col("loose_blocks") - 1)).alias("other"))
        .select(
            "family", "node", F.lit(False).alias("with_anchored"),
            F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
            (F.col("block") <= F.col("other")).alias("left_side"),
        )
        .unionByName(
            loose.where("anchored_blocks > 0")
            .select("*", F.explode(F.sequence(F.lit(0), F.col("anchored_blocks") - 1)).alias("j"))
            .select("family", "node", F.lit(True).alias("with_anchored"), F.col("block").alias("i"), "j", F.lit(True).alias("left_side"))
        )
        .unionByName(
            others.select("*", F.explode(F.sequence(F.lit(0), F.col("loose_blocks") - 1)).alias("i"))
            .select("family", "node", F.lit(True).alias("with_anchored"), "i", F.col("block").alias("j"), F.lit(False).alias("left_side"))
        )
    )


def most_common(counted: DataFrame, most: int) -> DataFrame:
    """The shingles with the largest counts ``n``, at most ``most`` of them."""
    levels = counted.groupBy(F.least("n", F.lit(10_000)).alias("n")).agg(F.count("*").alias("shingles")).collect()
    # The smallest count for which the list still stays within its bound.
    least, total = None, 0
    for level in sorted(levels, key=lambda row: -row.n):
        total += level.shingles
        if total > most:
            break
        least = level.n
    if least is None:
        # The top level alone is too large.
        return counted.orderBy(F.desc("n"), "shingle").limit(most).select("shingle")
    return counted.where(F.col("n") >= least).select("shingle")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: str = "0.8"
) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``text_hash`` (xxhash64 of the
    text), ``n_shingles``, ``component_id``, the smallest ``doc_id`` of the
    document's group, and ``component``, the group's own number, null for texts
    without shingles.  ``similarity`` is the smallest Jaccard similarity of a
    link, as exact decimal text.

    Null and wordless texts have no shingles and stay alone.  Rows with a null
    ``doc_id`` take part; their group's id is null only if no member has one.
    Repeated rows are members of one group.
    """
    threshold = Fraction(similarity)
    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    tables = WorkTables(docs.sparkSession)
    counted = tables.write(
        source.select("text").mapInArrow(_common_shingles(shingle_words), "shingle bigint, n bigint")
        .groupBy("shingle").agg(F.sum("n").alias("n")),
        "common_shingles",
    )
    common = most_common(counted, COMMON_SHINGLES).toArrow()
    common = Shared(docs.sparkSession, np.sort(common.column("shingle").to_numpy().view(np.uint64)))
    tables.drop("common_shingles")
    signatures = written(
        source.mapInArrow(
            _signatures(shingle_words, threshold, common),
            "doc_id bigint, text_hash bigint, n_shingles bigint, set_sum bigint, set_check bigint,"
            " counts binary, keys array<bigint>",
        ),
        "shingle_signatures",
    )
    texts = (
        signatures.where("n_shingles > 0")
        .groupBy("text_hash")
        .agg(*[F.min(c).alias(c) for c in ("doc_id", "set_sum", "set_check")])
    )
    # A node stands for all documents with its shingle set; one of its texts,
    # found again by hash and id, serves for comparisons.
    nodes = written(
        texts.groupBy("set_sum", "set_check")
        .agg(F.min("text_hash").alias("node"), F.min("doc_id").alias("first_doc"))
        .join(texts.select(F.col("text_hash").alias("node"), F.col("doc_id").alias("node_doc")), "node"),
        "shingle_nodes",
    )
    of_node = (F.col("text_hash") == F.col("node")) & F.col("doc_id").eqNullSafe(F.col("node_doc"))
    keyed = (
        signatures.where(F.size("keys") > 0)
        .join(nodes.select("node", "node_doc"), of_node)
        .select("node", F.col("n_shingles").alias("size"), F.explode("keys").alias("key"))
    )
    of_key = keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last"), F.count("*").alias("nodes"))
    shared = tables.write(keyed.join(of_key.where("a < last").drop("last"), "key").where("node != a"), "shared_keys")
    few = shared.where(F.col("nodes").between(3, NODES_OF_SMALL_KEY))
    many = shared.where(F.col("nodes") > NODES_OF_SMALL_KEY)
    pairs = (
        shared.select("a", F.col("node").alias("b"), F.col("size").alias("size_b"), F.lit(True).alias("first"))
        .unionByName(
            few.select("key", F.col("node").alias("a"), F.col("size").alias("size_a"))
            .join(few.select("key", F.col("node").alias("b"), F.col("size").alias("size_b")), "key")
            .where(F.col("a") < F.col("b"))
            .where(similar_size(threshold))
            .select("a", "b", "size_b", F.lit(False).alias("first"))
        )
        .groupBy("a", "b", "size_b")
        .agg(F.max("first").alias("first"))
    )
    points = tables.write(
        signatures.join(nodes.select("node", "node_doc"), of_node)
        .select("node", F.col("n_shingles").alias("size"), "counts")
        .dropDuplicates(["node"]),
        "set_points",
    )
    possible = tables.write(possible_pairs(pairs, points, threshold), "possible_pairs")
    compared = (
        possible.select(F.explode(F.array("a", "b")).alias("node"))
        .unionByName(many.select(F.explode(F.array("a", "node")).alias("node")))
        .distinct()
    )
    # Joined and freed of repeated rows by one key, so texts are shuffled once.
    chosen = nodes.join(compared, "node").select("node", F.xxhash64("node_doc", "node").alias("identity"))
    sets = tables.write(
        source.select("text", F.xxhash64("doc_id", "text_hash").alias("identity"))
        .join(chosen, "identity")
        .dropDuplicates(["identity"])
        .select("node", "text")
        .mapInArrow(_member_sets(shingle_words), "node bigint, shingles binary"),
        "shingle_sets",
    )
    near = tables.write(linked_pairs(possible.where("first"), sets, threshold), "first_links")

    # Nodes with the same leader are in one group; keys where all have the
    # same leader need no further comparison.
    leaders = near.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("leader"))
    further_pairs = (
        possible.where("not first")
        .join(leaders.toDF("a", "leader_a"), "a", "left")
        .join(leaders.toDF("b", "leader_b"), "b", "left")
        .where(F.coalesce("leader_a", "a") != F.coalesce("leader_b", "b"))
    )
    further = tables.write(linked_pairs(further_pairs, sets, threshold), "further_links")
    tables.drop("possible_pairs")

    led = many.join(leaders, "node", "left").withColumn("leader", F.coalesce("leader", "node"))
    unsettled = led.groupBy("key").agg(F.min("leader").alias("low"), F.max("leader").alias("high")).where("low < high")
    many = tables.write(
        many.join(unsettled.select("key"), "key", "left_semi").select("a", F.col("node").alias("b")).distinct(),
        "unsettled_pairs",
    )
    tables.drop("shared_keys")
    families = connected_components(many, "a", "b").withColumnRenamed("component", "family")
    near_family = near.join(families.withColumnRenamed("node", "a"), "a")
    anchors = (
        near_family.groupBy("family", "a").agg(F.count("*").alias("links"))
        .groupBy("family").agg(F.max_by("a", F.struct("links", "a")).alias("a"))
    )
    anchored = (
        near_family.join(anchors, ["family", "a"]).select("family", F.explode(F.array("a", "b")).alias("node")).distinct()
        .withColumn("anchored", F.lit(True))
    )
    # Blocks are laid out without the sets, which join their blocks at the end.
    # A first round on counts alone finds what is left to compare.
    placed = (
        points.select("node", "size").join(families, "node").join(anchored, ["family", "node"], "left")
        .withColumn("anchored", F.coalesce("anchored", F.lit(False)))
    )
    members = tables.write(_numbered_blocks(_by_size(placed, threshold)), "family_members")
    led_points = (
        points.join(members.select("node").distinct(), "node").join(leaders, "node", "left")
        .select("node", "counts", F.coalesce("leader", "node").alias("leader"))
    )
    still_open = tables.write(
        _block_pairs(members).join(led_points, "node")
        .groupBy("family", "with_anchored", "i", "j")
        .applyInArrow(_open_pairs(threshold), "a bigint, b bigint")
        .distinct(),
        "open_pairs",
    )
    in_families = tables.write(linked_pairs(still_open.where("b is not null"), sets, threshold), "open_links")
    still_open = still_open.where("b is null").select(F.col("a").alias("node"))
    members = tables.write(
        _numbered_blocks(_by_size(placed.join(still_open, "node", "left_semi"), threshold)), "family_blocks"
    )
    family_sets = tables.write(sets.join(members.select("node").distinct(), "node", "left_semi"), "family_sets")
    tables.drop("shingle_sets", "set_points", "family_members", "open_pairs")
    inside = tables.write(
        _block_pairs(members).join(family_sets, "node")
        .groupBy("family", "with_anchored", "i", "j")
        .applyInArrow(_block_links(threshold), "a bigint, b bigint"),
        "family_links",
    )
    tables.drop("family_sets", "family_blocks")
    groups = connected_components(near.unionByName(further).unionByName(in_families).unionByName(inside), "a", "b")
    tables.drop("first_links", "unsettled_pairs", "further_links", "open_links", "family_links")
    labelled = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_set = labelled.join(firsts, "component").select("set_sum", "set_check", "component", "component_id")
    return (
        signatures.drop("counts", "keys")
        .join(by_set, ["set_sum", "set_check"], "left")
        .select(
            "doc_id", "text_hash", "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
            "component",
        )
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id.

    Takes the options of ``near_duplicates``.  Of repeated rows one stays;
    texts without words belong to no group and all stay.
    """
    groups = written(near_duplicates(docs, **options), "near_duplicate_groups")
    identity = F.xxhash64("doc_id", "text_hash")
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    kept = groups.where("component is not null").groupBy("component").agg(first).select("first.*")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.withColumn("identity", F.xxhash64("row.doc_id", F.xxhash64("row.text")))
    worded = rows.join(kept.select(identity.alias("identity")), "identity", "left_semi").dropDuplicates(["identity"])
    wordless = rows.where(~F.coalesce("row.text", F.lit("")).rlike(WORD))
    return worded.unionByName(wordless).select("row.*")
