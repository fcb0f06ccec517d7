"""Vector arithmetic on fixed-length array columns.

Expressions are unrolled over the elements so they support whole-stage code generation, unlike
``zip_with`` and ``aggregate``, which Spark interprets.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, expr, lit


def is_finite(column: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(column) < float("inf")


def is_finite_vector(vector: str, rank: int) -> Column:
    """Check that a vector has exactly ``rank`` elements, all finite. Never returns null."""
    # Without a match, array_contains returns null instead of false if the array contains a null.
    return expr(
        f"coalesce(size({vector}) = {rank} AND NOT array_contains({vector}, double('nan'))"
        f" AND array_min({vector}) > double('-inf') AND array_max({vector}) < double('inf'), false)"
    )


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product, or null if either vector is null."""
    return expr(_balanced_sum_sql([f"{left}[{i}] * {right}[{i}]" for i in range(rank)]))


def squared_norm(vector: str, rank: int) -> Column:
    """Return the squared L2 norm of a vector."""
    return dot(vector, vector, rank)


def build_vector(element_sql: str, rank: int) -> Column:
    """Build a vector from the template ``element_sql``, replacing ``{f}`` with each index."""
    return expr(f"array({', '.join(element_sql.format(f=i) for i in range(rank))})")


def sum_of_outer_products(vector: str, rank: int) -> Column:
    """Aggregate vectors into the sum of their outer products, as a row-major upper triangle."""
    sums = [
        f"sum({vector}[{i}] * {vector}[{j}])"
        for i in range(rank)
        for j in range(i, rank)
    ]
    return expr(f"array({', '.join(sums)})")


def zero_vector(rank: int) -> Column:
    """Return a vector of zeros."""
    return array_repeat(lit(0.0), rank)


def _balanced_sum_sql(terms: list[str]) -> str:
    """Sum SQL terms as a balanced tree so high ranks do not nest too deeply for the analyzer."""
    if len(terms) <= 16:
        return " + ".join(terms)
    mid = len(terms) // 2
    return f"({_balanced_sum_sql(terms[:mid])}) + ({_balanced_sum_sql(terms[mid:])})"
