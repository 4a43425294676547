"""Ad hoc SQL queries over the feedback table."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

# Count rows with a given sentiment and phrase by airline and country. Punctuation in the phrase is
# escaped so that it matches literally. Matching is case-insensitive for ASCII only.
PHRASE_BY_COUNTRY_SQL = r"""
WITH matches AS (
    SELECT airline, country, count(*) AS count
    FROM feedback
    WHERE airline_sentiment = :sentiment
      AND text RLIKE concat('(?i)', regexp_replace(:phrase, r'\p{Punct}', r'\\$0'))
    GROUP BY airline, country
)
SELECT *
FROM (SELECT *, count / sum(count) OVER (PARTITION BY airline) AS airline_share FROM matches)
WHERE count >= :min_count
"""

# Top k complaint reasons per channel, from annotators who meet a minimum trust score.
TRUSTED_REASONS_SQL = """
WITH ranked AS (
    SELECT channel, negativereason, count(*) AS count,
           rank() OVER (PARTITION BY channel ORDER BY count(*) DESC) AS rank
    FROM feedback
    WHERE trust BETWEEN :min_trust AND 1 AND negativereason IS NOT NULL
    GROUP BY channel, negativereason
)
SELECT channel, negativereason, count FROM ranked WHERE rank <= :k
"""


def run_sql(
    feedback: DataFrame, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL against the `feedback` temp view, binding `:name` parameters as literal values."""
    feedback.createOrReplaceTempView("feedback")
    return feedback.sparkSession.sql(sql, args=dict(parameters or {}))
