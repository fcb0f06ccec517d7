"""Top-k recommendations and nearest neighbors from the stored model, with evaluation reports."""

from pyspark.sql import DataFrame, SparkSession

from stratafit.model import ITEMS, USERS, Model, union_sides
from stratafit.operators import evaluation
from stratafit.plans.inputs import WITH_INPUTS_SQL, Inputs, resolve_output_dir
from stratafit.search.recommend import find_audience, nearest_neighbors, recommend_items
from stratafit.sources.scratch import materialize
from stratafit.sources.tables import write_table

N_RECOMMENDATIONS = 10
AUDIENCE_SIZE = 20
N_SIMILAR_USERS = 5
# Approximate searches shrink each leaf's bounds to this fraction of its extent.
APPROXIMATE_REACH = 0.8


def recommend_top_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend the top 10 unrated items for each user. Writes ``recommendations``."""
    inputs = Inputs(spark, data_dir)
    recommendations = recommend_items(
        inputs.model(), inputs.ratings(), N_RECOMMENDATIONS
    )
    return write_table(
        recommendations, f"{resolve_output_dir(spark, output_dir)}/recommendations"
    )


# These queries score the full cross join, so they are only practical on small test tables.
_WITH_RECOMMENDATIONS_SQL = f"""{WITH_INPUTS_SQL},
candidates AS (
    SELECT user_id, item_id, list_dot_product(w, h) AS score
    FROM (SELECT * FROM users, items) ANTI JOIN cells USING (user_id, item_id)
),
lists AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS place,
           item_id, score
    FROM candidates QUALIFY place <= {N_RECOMMENDATIONS}
)
"""
TOP_ITEMS_SQL = f"{_WITH_RECOMMENDATIONS_SQL} SELECT * FROM lists"


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the approximate top 10 unrated items per user, trading some recall for speed."""
    inputs = Inputs(spark, data_dir)
    return recommend_items(
        inputs.model(), inputs.ratings(), N_RECOMMENDATIONS, APPROXIMATE_REACH
    )


def audience_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's top 20 users by predicted rating, excluding those who already rated it."""
    inputs = Inputs(spark, data_dir)
    return find_audience(inputs.model(), inputs.ratings(), AUDIENCE_SIZE)


AUDIENCE_SQL = f"""{_WITH_RECOMMENDATIONS_SQL}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS place,
       user_id, score
FROM candidates QUALIFY place <= {AUDIENCE_SIZE}
"""


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's 10 nearest neighbors by cosine similarity, to recommend related items."""
    return nearest_neighbors(Inputs(spark, data_dir).model(), ITEMS, N_RECOMMENDATIONS)


SIMILAR_ITEMS_SQL = f"""{WITH_INPUTS_SQL},
sized AS (SELECT *, sqrt(list_dot_product(h, h)) AS size FROM items WHERE size > 0),
cosines AS (
    SELECT a.item_id, b.item_id AS neighbor_id,
           list_dot_product(a.h, b.h) / (a.size * b.size) AS cosine
    FROM sized a JOIN sized b ON a.item_id <> b.item_id
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, neighbor_id)::INT
           AS place,
       neighbor_id, cosine
FROM cosines QUALIFY place <= {N_RECOMMENDATIONS}
"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 5 approximate nearest neighbors by cosine similarity."""
    model = Inputs(spark, data_dir).model()
    return nearest_neighbors(model, USERS, N_SIMILAR_USERS, APPROXIMATE_REACH)


def item_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's recommendation count with its rater count, to reveal popularity bias."""
    inputs = Inputs(spark, data_dir)
    model, ratings = inputs.model(), inputs.ratings()
    recommendations = recommend_items(model, ratings, N_RECOMMENDATIONS)
    return evaluation.item_exposure(recommendations, ratings, model)


EXPOSURE_SQL = f"""{_WITH_RECOMMENDATIONS_SQL}
SELECT item_id, (SELECT count(*) FROM cells WHERE cells.item_id = items.item_id) AS n_raters,
       count(place) AS n_lists, count(*) FILTER (place = 1) AS n_first,
       count(place) / nullif((SELECT count(*) FROM lists), 0) AS share
FROM items LEFT JOIN lists USING (item_id) GROUP BY item_id
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's recall@10 and NDCG@10 against new items they later rated 4 or higher."""
    inputs = Inputs(spark, data_dir)
    model, ratings = inputs.model(), inputs.ratings()
    relevant_pairs = materialize(
        evaluation.get_new_positive_pairs(inputs.events(), ratings, min_rating=4)
    )
    eval_users = model.side(USERS).join(
        relevant_pairs.selectExpr("user_id AS id").distinct(), "id", "semi"
    )
    eval_model = Model(union_sides(eval_users, model.side(ITEMS)), model.rank)
    recommendations = recommend_items(eval_model, ratings, N_RECOMMENDATIONS)
    metrics = evaluation.ranking_metrics(
        recommendations, relevant_pairs, N_RECOMMENDATIONS
    )
    return metrics.join(model.users, "user_id", "semi")


RANKING_QUALITY_SQL = f"""{_WITH_RECOMMENDATIONS_SQL},
relevant AS (
    SELECT DISTINCT user_id, item_id
    FROM valid_events SEMI JOIN users USING (user_id) ANTI JOIN cells USING (user_id, item_id)
    WHERE rating >= 4
),
hits AS (
    SELECT user_id, count(*) AS n_relevant, count(place) AS n_hits,
           coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM relevant LEFT JOIN lists USING (user_id, item_id) GROUP BY 1
)
SELECT user_id, n_relevant, n_hits, n_hits / n_relevant AS recall,
       gain / list_sum([1 / log2(p + 2) FOR p IN range(least(n_relevant, {N_RECOMMENDATIONS}))]) AS ndcg
FROM hits
"""
