"""Profile the rating history: counts, shape, data quality, skew and structure."""

from pyspark.sql import DataFrame, SparkSession

from stratafit.operators import graph, matrix, profile, spectrum
from stratafit.plans.inputs import WITH_INPUTS_SQL, Inputs, resolve_output_dir
from stratafit.sources.tables import write_table

CORE_MIN_CELLS = 5
N_SINGULAR_VALUES = 8


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's valid ratings, including duplicates."""
    return matrix.user_counts(Inputs(spark, data_dir).ratings())


USER_COUNTS_SQL = (
    f"{WITH_INPUTS_SQL} SELECT user_id, count(*) AS n_ratings FROM valid GROUP BY 1"
)


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's valid ratings, including duplicates."""
    return matrix.item_counts(Inputs(spark, data_dir).ratings())


ITEM_COUNTS_SQL = (
    f"{WITH_INPUTS_SQL} SELECT item_id, count(*) AS n_ratings FROM valid GROUP BY 1"
)


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum ids (for model dimensions) and the rating count (for step size decay)."""
    return matrix.matrix_shape(Inputs(spark, data_dir).ratings())


MATRIX_SHAPE_SQL = f"""{WITH_INPUTS_SQL}
SELECT max(user_id) AS max_user_id, max(item_id) AS max_item_id, count(*) AS n_ratings FROM valid
"""


def build_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse matrix, with one cell per rated pair and its ratings summed."""
    return Inputs(spark, data_dir).cells()


CELLS_SQL = f"{WITH_INPUTS_SQL} SELECT * FROM cells"


def ratings_health_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month that are invalid, out of range, or duplicates that inflate a cell."""
    return profile.data_quality_by_month(Inputs(spark, data_dir).table("ratings"))


DATA_QUALITY_BY_MONTH_SQL = """
WITH flagged AS (
    SELECT *, coalesce(user_id > 0 AND item_id > 0, false) AS has_ids,
           has_ids AND coalesce(isfinite(rating), false) AS is_valid
    FROM ratings
),
counted AS (SELECT *, count(*) OVER (PARTITION BY user_id, item_id, is_valid) AS n FROM flagged)
SELECT date_trunc('month', rated_on)::DATE AS month_start,
       count(*) AS n_rows,
       count(*) FILTER (NOT has_ids) AS n_bad_id,
       count(*) FILTER (has_ids AND NOT is_valid) AS n_bad_rating,
       count(*) FILTER (is_valid) AS n_valid,
       count(*) FILTER (is_valid AND (rating < 1 OR rating > 5)) AS n_off_scale,
       count(*) FILTER (is_valid AND n > 1) AS n_repeated
FROM counted GROUP BY 1
"""


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket ids by degree (number of cells) to show the matrix's sparsity and skew."""
    return profile.degree_histogram(Inputs(spark, data_dir).pairs())


DEGREE_HISTOGRAM_SQL = f"""{WITH_INPUTS_SQL},
degrees AS (
    SELECT side, id, count(n_ratings) AS n
    FROM positions LEFT JOIN cell_ends USING (side, id) GROUP BY ALL
)
SELECT side, CASE WHEN n = 0 THEN 0 ELSE pow(2, floor(log2(n)))::BIGINT END AS min_degree,
       count(*) AS n_ids, sum(n)::BIGINT AS n_cells
FROM degrees GROUP BY ALL
"""


def approx_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, items and cells per month and overall, to size training runs."""
    return profile.approx_profile(Inputs(spark, data_dir).ratings())


def compact_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap ids to a contiguous range, so that model size scales with the number of ids in use.

    Writes ``id_mapping``, which is also returned, and the remapped ``ratings``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    ratings = Inputs(spark, data_dir).ratings()
    mapping = write_table(matrix.dense_ids(ratings), f"{output_path}/id_mapping")
    write_table(matrix.remap_ids(ratings, mapping), f"{output_path}/ratings")
    return mapping


DENSE_IDS_SQL = f"""{WITH_INPUTS_SQL}
SELECT DISTINCT side, id, dense_rank() OVER (PARTITION BY side ORDER BY id) AS dense_id
FROM cell_ends
"""


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core: users and items with enough cells among them to determine their vectors."""
    return graph.k_core(Inputs(spark, data_dir).pairs(), CORE_MIN_CELLS)


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components. Predictions across them are meaningless."""
    return graph.connected_components(Inputs(spark, data_dir).ratings())


def matrix_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the leading singular values of the centered matrix, to help choose a rank."""
    return spectrum.leading_singular_values(
        Inputs(spark, data_dir).mean_cells(), N_SINGULAR_VALUES
    )
