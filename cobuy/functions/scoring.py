"""Scalar expressions used to score and report.

All are built-in Spark expressions, so they run inside generated code and
give the same bits as any engine evaluating the same IEEE operations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cosine_from_counts(shared: Column | str, buyers1: Column | str, buyers2: Column | str) -> Column:
    """Cosine of two 0/1 buyer vectors from three counts.

    For binary vectors the dot product is the number of shared buyers and each
    norm is the square root of the buyer count, so no vector is ever built.
    The divisor is the product of the two square roots, exactly in that form;
    the value is never clamped (three of three shared gives 1.0000000000000002).
    """
    return _col(shared).cast("double") / (
        F.sqrt(_col(buyers1).cast("double")) * F.sqrt(_col(buyers2).cast("double"))
    )


def cosine_of_arrays(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity of two equally long ``ARRAY<DOUBLE>`` vectors.

    Returns 0.0 when either norm is zero.  Vectors of different lengths raise
    an error instead of being silently truncated.
    """
    a, b = _col(a), _col(b)
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    norm_a = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))
    norm_b = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x * x))
    checked = F.when(
        F.size(a) != F.size(b),
        F.raise_error(F.lit("cosine_of_arrays: vectors differ in length")),
    )
    return F.coalesce(
        checked.cast("double"),
        F.when((norm_a == 0.0) | (norm_b == 0.0), F.lit(0.0)).otherwise(dot / (norm_a * norm_b)),
    )


def binary_sparse_cosine(indices1: Column | str, indices2: Column | str) -> Column:
    """Cosine of two 0/1 vectors stored as arrays of their non-zero positions.

    The dot product is the number of common positions and each norm the
    square root of the number of positions; the divisor keeps the product of
    the two square roots, as ``cosine_from_counts`` does.
    """
    a, b = _col(indices1), _col(indices2)
    return cosine_from_counts(F.size(F.array_intersect(a, b)), F.size(a), F.size(b))


def percent_rounded_up(hits: Column | str, total: Column | str) -> Column:
    """``hits / total * 100`` as a double, rounded up to two decimals.

    The ceiling is taken on the double's shortest decimal text, so 7 of 100
    (7.000000000000001 as a double) gives 7.01, as a report printing the
    double and rounding it up would.  NULL when ``total`` is zero.
    """
    ratio = _col(hits).cast("double") / _col(total).cast("double") * F.lit(100.0)
    as_decimal = ratio.cast("string").cast("decimal(38,20)")
    return F.when(_col(total) > 0, F.ceil(as_decimal, 2).cast("decimal(18,2)"))
