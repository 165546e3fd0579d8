"""Array-valued vector expressions evaluated inside the JVM with higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a, b) -> Column:
    """Inner product of two equal-length numeric arrays."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def norm(a) -> Column:
    """Euclidean length of a numeric array."""
    return F.sqrt(dot(a, a))


def cosine(a, b) -> Column:
    """Dot product over the product of lengths; null when either vector is all zeros."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def scale_vector(a, b) -> Column:
    """Element-wise product of two arrays."""
    return F.zip_with(_col(a), _col(b), lambda x, y: x * y)


def sigmoid(z) -> Column:
    """1 / (1 + e^-z)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(z)))


def logistic_loss(z, y) -> Column:
    """-y z + ln(1 + e^z) in the overflow-free form max(z, 0) - y z + ln(1 + e^-|z|)."""
    z, y = _col(z), _col(y)
    return F.greatest(z, F.lit(0.0)) - y * z + F.log1p(F.exp(-F.abs(z)))


def softmax(a) -> Column:
    """exp(a - max a) normalised to sum to 1."""
    arr = _col(a)
    shifted = F.transform(arr, lambda v: F.exp(v - F.array_max(arr)))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(shifted, lambda v: v / total)


def design_row(columns, intercept: bool = True) -> Column:
    """Features cast to double in one array, with a trailing constant 1 for the intercept."""
    parts = [_col(c).cast("double") for c in columns]
    if intercept:
        parts.append(F.lit(1.0))
    return F.array(*parts)
