"""Column expressions over dense vectors stored as ``array<float>``.

Everything here is a built-in Spark expression (higher-order array functions),
so it runs inside the JVM and never ships rows to Python.  Distances are
computed in double precision whatever the storage type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Length of the vectors produced by the text model the tickets were embedded with.
DEFAULT_DIM = 384

# Vector problems, in the order they are checked.
WRONG_DIMENSION = "wrong_dimension"
NULL_ELEMENT = "null_element"
NON_FINITE = "non_finite"
ZERO_VECTOR = "zero_vector"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def vector_problem(vec, dim: int = DEFAULT_DIM) -> Column:
    """First reason a non-NULL vector cannot be used in distance analyses, else NULL.

    A NULL vector (not embedded yet) is not a problem and also gives NULL.
    """
    v = _col(vec)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.size(v) != dim, F.lit(WRONG_DIMENSION))
        .when(F.exists(v, lambda x: x.isNull()), F.lit(NULL_ELEMENT))
        .when(~F.forall(v, _finite), F.lit(NON_FINITE))
        .when(F.forall(v, lambda x: x == 0), F.lit(ZERO_VECTOR))
        .otherwise(F.lit(None).cast("string"))
    )


def is_usable(vec, dim: int = DEFAULT_DIM) -> Column:
    """True for a vector of exactly ``dim`` non-NULL finite values, not all zero.

    One pass over the elements: the sum of ``x * 0`` is NULL if an element is
    NULL and NaN if one is NaN or infinite, else exactly 0.  ``array_max`` and
    ``array_min`` (compiled built-ins) then rule out the all-zero vector.
    """
    v = _col(vec)
    # Start from (first element x 0) so the sum keeps the element type, float or double.
    zero = F.try_element_at(v, F.lit(1)) * F.lit(0)
    probe = F.aggregate(v, zero, lambda acc, x: acc + x * F.lit(0))
    return (
        v.isNotNull()
        & (F.size(v) == dim)
        & F.coalesce(probe == 0, F.lit(False))
        & ((F.array_max(v) != 0) | (F.array_min(v) != 0))
    )


def to_vector(col, dim: int = DEFAULT_DIM, element: str = "float") -> Column:
    """Coerce to ``array<element>`` of exactly ``dim`` finite values; anything else fails the query.

    NULL stays NULL (a row not embedded yet).
    """
    v = _col(col).cast(f"array<{element}>")
    found = F.concat(F.lit(f"expected {dim} finite values, got "), F.size(F.filter(v, _finite)).cast("string"))
    sound = (F.size(v) == dim) & F.forall(v, _finite)
    return F.when(v.isNull() | sound, v).otherwise(F.raise_error(found).cast(f"array<{element}>"))


def as_double(vec) -> Column:
    return _col(vec).cast("array<double>")


def dot(a, b) -> Column:
    """Inner product in double precision."""
    prods = F.zip_with(as_double(a), as_double(b), lambda x, y: x * y)
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm(a) -> Column:
    """Euclidean norm in double precision."""
    d = as_double(a)
    return F.sqrt(F.aggregate(d, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x))


def cosine_distance(a, b) -> Column:
    """1 - a.b / (|a| |b|); NULL when either side has zero length."""
    return F.lit(1.0) - F.try_divide(dot(a, b), norm(a) * norm(b))


def register_sql_functions(spark: SparkSession) -> None:
    """Let SQL text of this session call ``cosine_distance(a, b)`` on two vector columns."""
    product = "aggregate(zip_with({0}, {1}, (x, y) -> x * y), 0D, (total, v) -> total + v)"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION cosine_distance(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>) RETURNS DOUBLE
        RETURN 1 - try_divide({product.format("a", "b")}, sqrt({product.format("a", "a")}) * sqrt({product.format("b", "b")}))
    """)


def l2_normalize(df: DataFrame, vec: str, out: str | None = None, out_type: str = "float") -> DataFrame:
    """Scale ``vec`` to unit length in column ``out`` (default: in place).

    The norm is computed in double once per row as its own column (a norm
    written inside the element lambda would be recomputed for every element);
    an all-zero vector stays zero and a vector with a NULL, NaN or infinite
    element gives NULL.
    """
    out = out or vec
    v = F.col(vec)
    scaled = F.transform(
        as_double(v), lambda x: F.when(F.col("_l2") == 0, x).otherwise(x / F.col("_l2")).cast(out_type)
    )
    bad = F.exists(v, lambda x: x.isNull() | ~_finite(x))
    return (
        df.withColumn("_l2", norm(v))
        .withColumn(out, F.when(v.isNull() | bad, F.lit(None)).otherwise(scaled))
        .drop("_l2")
    )


def round_half_up(x, places: int) -> Column:
    """Round half away from zero (SQL ``ROUND``)."""
    return F.round(_col(x), places)
