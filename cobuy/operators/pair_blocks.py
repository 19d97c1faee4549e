"""Shared buyers of product pairs, counted where both products' purchases meet.

Products are dealt to blocks by a hash of their id.  For every two blocks one
group of rows holds all purchases of their products, so it can count both the
customers that two products share and the buyers of each product.  A purchase
travels once per block, in a few bytes, while the far more numerous pairs are
made and counted within a group and never shuffled.

The products of a bulk account are spread over all groups, the partners of a
best-seller over as many groups as there are blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# More blocks make smaller groups and send each purchase more often.  Jobs with
# many shuffle partitions get more blocks than these.
FEWEST_BLOCKS = 16
# Pairs that a task makes at once, before equal ones are counted, unless a
# single product has more.
MOST_PAIRS = 1 << 23

PACK_SCHEMA = "pack long, customers int, block int, lowest long, sizes binary, products binary"
PAIR_COLUMNS = ["item1", "item2", "shared", "buyers1", "buyers2"]


def narrow(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, each in as few bytes as the largest needs."""
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def wide(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}")


def pack_baskets(batches: Iterator[pa.RecordBatch], chunk: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """One row per ``chunk`` customers and block: how many of its products each bought, and which."""
    pack = TaskContext.get().partitionId() << 40
    for batch in batches:
        for start in range(0, batch.num_rows, chunk):
            baskets = batch.column("products").slice(start, chunk)
            products = baskets.flatten().to_numpy(zero_copy_only=False)
            customer = np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy(zero_copy_only=False))
            block = (products.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(blocks)
            rows = []
            for b in np.unique(block):
                here = block == b
                lowest = products[here].min()
                offsets = products[here].astype(np.uint64) - lowest.astype(np.uint64)
                sizes = np.bincount(customer[here], minlength=len(baskets))
                rows.append((pack, len(baskets), int(b), int(lowest), narrow(sizes), narrow(offsets)))
            pack += 1
            if rows:
                types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in PACK_SCHEMA.split(", ")])


def unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The purchases of a group by ascending customer within each block.

    Returns their customers, their products and whether they are of the first block.
    """
    rows = rows.sort_by([("block", "ascending"), ("pack", "ascending")])
    _, first, pack = np.unique(rows["pack"].to_numpy(), return_index=True, return_inverse=True)
    customers, block = rows["customers"].to_numpy(), rows["block"].to_numpy()
    before = np.cumsum(customers[first]) - customers[first]
    customer, product, counts = [], [], []
    for i, (sizes, offsets) in enumerate(zip(rows["sizes"], rows["products"])):
        sizes = wide(sizes.as_py(), customers[i])
        counts.append(int(sizes.sum()))
        start = before[pack[i]]
        customer.append(np.repeat(np.arange(start, start + customers[i], dtype=np.int32), sizes))
        lowest = np.int64(rows["lowest"][i].as_py()).astype(np.uint64)
        product.append((wide(offsets.as_py(), counts[-1]).astype(np.uint64) + lowest).view(np.int64))
    return np.concatenate(customer), np.concatenate(product), np.repeat(block == block[0], counts)


def numbered(product: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids in ascending order, and for each purchase the place of its product there."""
    found = pa.array(product).dictionary_encode()
    ids = found.dictionary.to_numpy()
    by_id = np.argsort(ids)
    place = np.empty(len(ids), np.int32)
    place[by_id] = np.arange(len(ids), dtype=np.int32)
    return ids[by_id], place[found.indices.to_numpy()]


def shared_buyers(customer: np.ndarray, product: np.ndarray, left: np.ndarray, within: bool) -> Iterator[np.ndarray]:
    """Rows ``item1``, ``item2`` and ``shared`` of the pairs of a ``left`` with another product.

    The other one is not ``left``, or ``left`` too if ``within``.
    """
    right = left if within else ~left
    partners, bought = product[right], np.bincount(customer[right], minlength=customer.max() + 1)
    start = np.cumsum(bought) - bought
    by_product = np.flatnonzero(left)[np.argsort(product[left])]
    product, customer = product[by_product], customer[by_product]
    made, start = bought[customer], start[customer]
    until = np.cumsum(made)
    base = int(max(product.max(), partners.max(initial=0))) + 1

    begin = 0
    while begin < len(product):
        done = until[begin] - made[begin]
        end = np.searchsorted(until, done + MOST_PAIRS, "right")
        if end < len(product):
            # Only whole products, at least one.
            end = max(np.searchsorted(product, product[end]), np.searchsorted(product, product[begin], "right"))
        part = slice(begin, end)
        one = np.repeat(product[part].astype(np.int64), made[part])
        other = partners[np.repeat(start[part] - (until[part] - made[part] - done), made[part]) + np.arange(len(one))]
        if within:
            one, other = one[one < other], other[one < other]
        pairs = one * base + other
        pairs.sort()
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        one, other = np.divmod(pairs[first], base)
        yield np.stack([np.minimum(one, other), np.maximum(one, other), np.diff(first, append=len(pairs))])
        begin = end


def among_best(product: np.ndarray, partner: np.ndarray, similarity: np.ndarray, n: int) -> np.ndarray:
    """The positions of each product's ``n`` partners of highest similarity, ties to the smaller one."""
    # The best of n shares of a product's partners are n partners, so none
    # below the least of them can be among the n best.
    tops = np.zeros((product.max(initial=0) + 1) * n)
    np.maximum.at(tops, product * n + partner % n, similarity)
    near = np.flatnonzero(similarity >= tops.reshape(-1, n).min(axis=1)[product])
    order = near[np.lexsort((partner[near], -similarity[near], product[near]))]
    first = np.flatnonzero(np.diff(product[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    return order[place < n]


def best_pairs(pairs: Iterator[np.ndarray], buyers: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Leaves out pairs that are beaten by ``n`` others of each of their products.

    A product's partners with a smaller and with a larger id are judged apart.
    """

    def best(found: list[np.ndarray]) -> np.ndarray:
        item1, item2, shared = rows = np.concatenate(found, axis=1)
        similarity = shared / (np.sqrt(buyers[item1]) * np.sqrt(buyers[item2]))
        kept = np.union1d(among_best(item1, item2, similarity, n), among_best(item2, item1, similarity, n))
        return rows[:, kept]

    held, fresh = np.empty((3, 0), np.int64), []
    for some in pairs:
        fresh.append(some)
        if sum(rows.shape[1] for rows in fresh) > held.shape[1] + MOST_PAIRS // 4:
            held, fresh = best([held, *fresh]), []
    yield best([held, *fresh])


def count_pairs(rows: pa.Table, within: bool, best: int | None) -> Iterator[pa.RecordBatch]:
    """Every pair between the group's two blocks, or ``within`` its only one, that shares a buyer."""
    customer, product, left = unpack(rows)
    ids, product = numbered(product)
    buyers = np.bincount(product)
    pairs = shared_buyers(customer, product, left, within)
    for item1, item2, shared in pairs if best is None else best_pairs(pairs, buyers, best):
        columns = [ids[item1], ids[item2], shared, buyers[item1], buyers[item2]]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], PAIR_COLUMNS)


def count_in_blocks(purchases: DataFrame, chunk: int, best: int | None = None) -> DataFrame:
    """``item1 < item2``, ``shared``, ``buyers1``, ``buyers2`` of all pairs with a common customer.

    ``chunk`` customers are packed into one row.  With ``best``, pairs may be
    missing that are not among the ``best`` most similar larger partners of
    ``item1`` nor among the ``best`` most similar smaller partners of ``item2``.
    """

    # An explicit count keeps adaptive execution from merging the packed
    # purchases, small next to the pairs they make, into a few tasks.
    partitions = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(FEWEST_BLOCKS, isqrt(partitions))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_baskets(batches, chunk, blocks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        one, other = divmod(rows["salt"][0].as_py(), blocks)
        return count_pairs(rows, one == other, best)

    products = F.collect_list(F.col("product_id").cast("long")).alias("products")
    baskets = purchases.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(products)
    packs = baskets.select("products").mapInArrow(pack, PACK_SCHEMA)
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    salted = packs.select("*", other).withColumn(
        "salt", F.least("block", "other") * blocks + F.greatest("block", "other")
    )
    groups = salted.drop("other").repartition(partitions, "salt").groupBy("salt")
    return groups.applyInArrow(count, ", ".join(f"{name} long" for name in PAIR_COLUMNS))
