"""Array expressions for embeddings and class-probability vectors."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays, summed in double."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    """Euclidean length of a numeric array, in double."""
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity in double; 0 when either vector is all zero."""
    na, nb = norm(a), norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))


def top_position(probs: Column) -> Column:
    """0-based position of the largest value; ties go to the lowest position.

    NaN counts as the largest value, matching Spark's ordering of doubles.
    """
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def top_value(probs: Column) -> Column:
    """The largest value of the array, as double."""
    return F.array_max(probs).cast("double")
