"""Input tables and shared configuration for plans."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stratafit.functions.blocks import BlockGrid
from stratafit.model import Model
from stratafit.operators import matrix
from stratafit.operators.blocking import infer_grid
from stratafit.params import TrainingParams
from stratafit.sources.scratch import new_scratch_path
from stratafit.sources.tables import read_model, read_table

# Hyperparameters for a new model, and for the higher-rank model stored in the factor tables.
NEW_MODEL_PARAMS = TrainingParams(rank=4, num_blocks=7, epochs=2, beta=0.8, reg=0.1)
STORED_MODEL_PARAMS = TrainingParams(rank=8, num_blocks=7, epochs=2, beta=0.8, reg=0.1)
EXPORTED_RANK = 4


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory of the tables defined in ``stratafit.sources.tables.SCHEMAS``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_table(self.spark, self.data_dir, name)

    def ratings(self) -> DataFrame:
        """Return the valid rows of the rating history."""
        return matrix.valid_ratings(self.table("ratings"))

    def cells(self) -> DataFrame:
        """Return the rating matrix cells, summing ratings for duplicate user-item pairs."""
        return matrix.build_cells(self.ratings())

    def mean_cells(self) -> DataFrame:
        """Return the rating matrix cells, averaging ratings for duplicate user-item pairs."""
        return matrix.mean_cells(self.ratings())

    def pairs(self) -> DataFrame:
        """Return the distinct user-item pairs in the rating history."""
        return matrix.rated_pairs(self.ratings())

    def grid(self) -> BlockGrid:
        """Infer the default block grid from the rating history."""
        return infer_grid(self.ratings(), NEW_MODEL_PARAMS.num_blocks)

    def events(self) -> DataFrame:
        """Return the valid, deduplicated events from the rating feed."""
        return matrix.valid_events(self.table("rating_feed"))

    def model(self) -> Model:
        """Load the stored model, keeping only valid vectors."""
        return read_model(self.spark, self.data_dir, STORED_MODEL_PARAMS.rank)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path on shared storage."""
    return output_dir or new_scratch_path(spark, "output")


# The same inputs as CTEs for the DuckDB reference queries. Blocks are assigned with NTILE,
# independently of the closed-form expression that the library uses.
WITH_INPUTS_SQL = """
WITH RECURSIVE
valid AS (SELECT * FROM ratings WHERE user_id > 0 AND item_id > 0 AND isfinite(rating)),
cells AS (
    SELECT user_id, item_id, sum(rating) AS rating, count(*) AS n_ratings FROM valid GROUP BY ALL
),
mean_cells AS (SELECT user_id, item_id, avg(rating) AS rating FROM valid GROUP BY ALL),
cell_ends AS (
    SELECT 'W' AS side, user_id AS id, n_ratings FROM cells
    UNION ALL SELECT 'H', item_id, n_ratings FROM cells
),
valid_events AS (
    SELECT DISTINCT * FROM rating_feed WHERE user_id > 0 AND item_id > 0 AND isfinite(rating)
),
stored AS (
    SELECT 'W' AS side, user_id AS id, features FROM user_factors
    UNION ALL SELECT 'H', item_id, features FROM item_factors
),
usable AS MATERIALIZED (
    SELECT * FROM stored
    WHERE id > 0 AND len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
),
users AS (SELECT id AS user_id, features AS w FROM usable WHERE side = 'W'),
items AS (SELECT id AS item_id, features AS h FROM usable WHERE side = 'H'),
scored AS (
    SELECT *, rating - list_dot_product(w, h) AS error
    FROM cells JOIN users USING (user_id) JOIN items USING (item_id)
),
positions AS (
    SELECT side, id, (ntile(7) OVER (PARTITION BY side ORDER BY id) - 1)::INT AS block
    FROM (SELECT side, unnest(generate_series(1, max(id))) AS id FROM cell_ends GROUP BY side)
),
user_axis AS (
    SELECT id AS user_id, block AS user_block, id - min(id) OVER (PARTITION BY block) AS user_offset
    FROM positions WHERE side = 'W'
),
item_axis AS (
    SELECT id AS item_id, block AS item_block, id - min(id) OVER (PARTITION BY block) AS item_offset
    FROM positions WHERE side = 'H'
),
blocked AS (SELECT * FROM cells JOIN user_axis USING (user_id) JOIN item_axis USING (item_id)),
all_blocks AS (SELECT (n // 7)::INT AS user_block, (n % 7)::INT AS item_block FROM range(49) r(n))
"""
