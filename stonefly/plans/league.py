"""Jobs on the matches of a league."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stonefly.operators import aggregates
from stonefly.plans.common import table

STANDINGS_SQL = """
WITH s AS (SELECT team1 AS team, winner FROM league_matches UNION ALL SELECT team2, winner FROM league_matches)
SELECT team, count(*) AS played, count(*) FILTER (WHERE winner = team) AS won FROM s GROUP BY 1
"""


def standings(spark: SparkSession, root: str) -> DataFrame:
    """Matches played and won by each team; a match without a winner counts as played by both."""
    return aggregates.standings(table(spark, root, "league_matches"), "team1", "team2", "winner", "team")
