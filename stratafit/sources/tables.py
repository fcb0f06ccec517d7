"""Schemas and I/O for Parquet tables, including models stored as user and item factor tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, NumericType

from stratafit.errors import InvalidInputError
from stratafit.model import ID_COLUMN, ITEMS, USERS, Model, union_sides
from stratafit.session import dropping_shuffles, run_concurrently
from stratafit.sources.filesystem import require_replaceable

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, rated_on date",
    "rating_feed": (
        "event_id bigint, user_id bigint, item_id bigint, rating double,"
        " rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "score_requests": (
        "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp_ntz"
    ),
    "user_factors": "user_id bigint, features array<double>",
    "item_factors": "item_id bigint, features array<double>",
    "triple_lines": "line_id bigint, file_name string, line string",
    "item_files": "file_name string, file_text string",
    "factor_csv": "side string, line_no bigint, first_col bigint, line string",
    "run_configs": (
        "config_id bigint, num_factors int, num_blocks int, num_epochs int, beta double, reg double"
    ),
}
FACTOR_TABLES = {USERS: "user_factors", ITEMS: "item_factors"}


def table_path(folder: str, table_name: str) -> str:
    """Return the path of the named table under ``folder``."""
    return f"{folder}/{table_name}.parquet"


def factor_paths(folder: str) -> dict[str, str]:
    """Return the paths of a model's factor tables, keyed by side."""
    return {side: table_path(folder, name) for side, name in FACTOR_TABLES.items()}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the named table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def write_table(
    table: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    spark: SparkSession | None = None,
    **options: str,
) -> DataFrame:
    """Write a table in overwrite mode and return a DataFrame that reads it back."""
    require_replaceable(table.sparkSession, path)
    with dropping_shuffles(table.sparkSession):
        writer = table.write.options(**options)
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    written_df = (spark or table.sparkSession).read.schema(table.schema).parquet(path)
    return written_df.select(*table.columns) if partition_by else written_df


def read_ratings_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings table, casting the ids to bigint and the rating to double.

    Accepts any schema with integer ``user_id`` and ``item_id`` columns and a numeric ``rating``.
    """
    df = spark.read.parquet(path)
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_types = {
        "user_id": IntegralType,
        "item_id": IntegralType,
        "rating": NumericType,
    }
    invalid_cols = [
        name
        for name, dtype in expected_types.items()
        if not isinstance(actual_types.get(name), dtype)
    ]
    if invalid_cols:
        raise InvalidInputError(
            f"{path}: {', '.join(invalid_cols)} missing or mistyped in {df.schema.simpleString()}"
        )
    target_types = {"user_id": "bigint", "item_id": "bigint", "rating": "double"}
    return df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in target_types.items()}
    )


def read_factor_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read both factor tables as ``(side, id, features)``, including invalid vectors."""
    return union_sides(
        *(read_table(spark, folder, name) for name in FACTOR_TABLES.values())
    )


def write_factor_tables(factors_df: DataFrame, folder: str) -> None:
    """Write a DataFrame with leading ``(side, id)`` columns as separate user and item tables."""

    def write_side(side: str) -> None:
        side_df = factors_df.where(col("side") == side).drop("side")
        write_table(
            side_df.withColumnRenamed("id", ID_COLUMN[side]), factor_paths(folder)[side]
        )

    run_concurrently(factors_df.sparkSession, write_side, FACTOR_TABLES)


def read_model(spark: SparkSession, folder: str, rank: int) -> Model:
    """Load a saved model, keeping only its valid vectors."""
    return Model.from_usable(read_factor_tables(spark, folder), rank)


def write_model(model: Model, folder: str) -> Model:
    """Save a model, overwriting any existing one, and return it reloaded from storage."""
    write_factor_tables(model.factors, folder)
    return Model(read_factor_tables(model.factors.sparkSession, folder), model.rank)
