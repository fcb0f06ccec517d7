"""Matrix factorization model: the dot product of a user and an item vector predicts a rating."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from stratafit.errors import DivergenceError
from stratafit.functions.vectors import is_finite_vector

# The rating matrix is approximated by the product W x H, and each side is named after its matrix.
USERS = "W"
ITEMS = "H"
ID_COLUMN = {USERS: "user_id", ITEMS: "item_id"}
FACTORS_SCHEMA = "side string, id bigint, features array<double>"


@dataclass(frozen=True)
class Model:
    """Factor vectors of length ``rank`` as ``(side, id, features)`` rows, unique on side and id."""

    factors: DataFrame
    rank: int

    @classmethod
    def from_usable(cls, factors: DataFrame, rank: int) -> "Model":
        """Build a model from the rows with a positive id and exactly ``rank`` finite features."""
        return cls(
            factors.where((col("id") > 0) & is_finite_vector("features", rank)), rank
        )

    def side(self, side: str) -> DataFrame:
        """Return the user or item vectors as ``(id, features)``."""
        return self.factors.where(col("side") == side).select("id", "features")

    @property
    def users(self) -> DataFrame:
        """User vectors as ``(user_id, w)``, ready to join."""
        return self.side(USERS).toDF("user_id", "w")

    @property
    def items(self) -> DataFrame:
        """Item vectors as ``(item_id, h)``, ready to join."""
        return self.side(ITEMS).toDF("item_id", "h")

    def entries(self) -> DataFrame:
        """Explode the vectors into one ``(side, id, factor, value)`` row per element."""
        return self.factors.select(
            "side", "id", posexplode("features").alias("factor", "value")
        )

    def stored_by(self, store: Callable[[DataFrame], DataFrame]) -> "Model":
        """Materialize the factors with ``store`` and return a model backed by the stored data."""
        return Model(store(self.factors), self.rank)

    def updated_with(self, updates: DataFrame) -> "Model":
        """Return a new model with the ``(side, id, features)`` rows upserted by side and id."""
        unchanged = self.factors.join(updates, ["side", "id"], "anti")
        return Model(unchanged.unionByName(updates), self.rank)

    def require_finite(self) -> "Model":
        """Return the model, or raise ``DivergenceError`` if any factor is NaN or infinite."""
        if not self.factors.where(~is_finite_vector("features", self.rank)).isEmpty():
            raise DivergenceError(
                "some factors are not finite; train with a smaller step"
            )
        return self


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union a user and an item DataFrame into one whose first columns are ``(side, id)``.

    The first column of each input must be its id.
    """

    def with_side(df: DataFrame, side: str) -> DataFrame:
        id_col, *value_cols = df.columns
        return df.select(lit(side).alias("side"), col(id_col).alias("id"), *value_cols)

    return with_side(users, USERS).unionByName(with_side(items, ITEMS))


def explode_sides() -> Column:
    """Unpivot ``user_id`` and ``item_id`` into two ``(side, id)`` rows."""
    return expr(f"stack(2, '{USERS}', user_id, '{ITEMS}', item_id) AS (side, id)")
