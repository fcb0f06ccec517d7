"""Data quality checks on the raw text input in the ``triple_lines`` and ``item_files`` tables."""

from pyspark.sql import DataFrame, SparkSession

from stratafit.plans.inputs import Inputs
from stratafit.sources.rating_text import count_reasons, parse_item_texts, parse_triples


def input_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that would be loaded or rejected, by file and reason."""
    inputs = Inputs(spark, data_dir)
    triples = parse_triples(inputs.table("triple_lines"))
    return count_reasons(
        triples.unionByName(parse_item_texts(inputs.table("item_files")))
    )


WITH_PARSED_LINES_SQL = r"""
WITH
item_texts AS (
    SELECT file_name, pieces,
           if(len(digits) <= 18, nullif(try_cast(digits AS BIGINT), 0), NULL) AS item
    FROM (
        SELECT file_name, string_split(file_text, chr(10)) AS pieces,
               regexp_extract(pieces[1], '[0-9]+') AS digits
        FROM item_files
    )
),
raw_lines AS (
    SELECT 'triples' AS layout, file_name, NULL::BIGINT AS item, line FROM triple_lines
    UNION ALL
    SELECT 'item_files', file_name, item, unnest(pieces[2:len(pieces) - (pieces[-1] = '')::INT])
    FROM item_texts WHERE item IS NOT NULL
),
numbers AS (
    SELECT *, list_transform(string_split(line, ','), lambda field: try_cast(
        regexp_extract(field, '^[\s\v]*([+-]?[0-9]{1,18})[\s\v]*$', 1) AS BIGINT
    )) AS fields
    FROM raw_lines
),
parsed AS (
    SELECT layout, file_name, fields[1] AS user_id, coalesce(item, fields[2]) AS item_id,
           if(layout = 'triples', fields[3], fields[2])::DOUBLE AS rating,
           CASE WHEN len(fields) < 3 OR (layout = 'item_files' AND len(fields) > 3)
                    THEN 'field_count'
                WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL THEN 'not_integer'
                WHEN user_id < 1 OR item_id < 1 THEN 'bad_id'
                ELSE 'ok' END AS reason
    FROM numbers
)
"""

REJECT_REPORT_SQL = f"""{WITH_PARSED_LINES_SQL}
SELECT layout, file_name, reason, count(*) AS n_lines FROM parsed GROUP BY ALL
UNION ALL SELECT 'item_files', file_name, 'bad_header', 1 FROM item_texts WHERE item IS NULL
"""
