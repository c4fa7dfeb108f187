"""Dense-vector arithmetic on ``array<double>`` columns, JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(F.transform(a, lambda x: x * x), F.lit(0.0), lambda acc, x: acc + x))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; null when a vector is missing or has zero norm."""
    denom = norm(a) * norm(b)
    return F.when(a.isNotNull() & b.isNotNull() & (denom > 0), dot(a, b) / denom)


def to_double(a: Column) -> Column:
    return F.transform(a, lambda x: x.cast("double"))


def has_non_finite(a: Column) -> Column:
    """True when any element is NaN or infinite."""
    return F.exists(a, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def mean_of_arrays(arrays: Column) -> Column:
    """Element-wise mean of a (short) array of equal-length vectors.

    Used only on per-row arrays whose size is bounded by a lexicon entry,
    never as a way to gather a group.
    """
    first = F.element_at(arrays, 1)
    n = F.size(arrays)
    sums = F.aggregate(
        arrays,
        F.transform(first, lambda _: F.lit(0.0)),
        lambda acc, v: F.zip_with(acc, v, lambda x, y: x + y),
    )
    return F.when(n > 0, F.transform(sums, lambda x: x / n))


def weighted_vector_sum(vector: str, weight: str, dim: int) -> list[Column]:
    """Per-dimension ``sum(weight * vector[i])`` aggregates over named columns.

    One scalar aggregate per dimension keeps the group-by a plain hash
    aggregate with map-side partial sums; nothing is exploded per dimension.
    Each is parsed from SQL text, one call per dimension.
    """
    return [F.expr(f"sum(`{weight}` * `{vector}`[{i}]) AS _d{i}") for i in range(dim)]


def assemble(dim: int, divisor: str) -> Column:
    """The array of per-dimension sums ``_d0 ...`` divided by the named column."""
    return F.expr("array(" + ", ".join(f"_d{i} / `{divisor}`" for i in range(dim)) + ")")
