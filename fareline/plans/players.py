"""Player profiles: one row per player, counts per name and the declared checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.quality import Check
from fareline.operators.relational import dedup_keep_first

PROFILE_COLUMNS = ["player_id", "username", "name", "followers", "status"]


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One row per player, from its latest fetch (remaining columns break ties)."""
    order = [F.col("fetched_at").desc()] + [F.col(c).asc_nulls_first() for c in profiles.columns
                                            if c not in ("player_id", "fetched_at")]
    return dedup_keep_first(profiles, ["player_id"], order).select(*PROFILE_COLUMNS)


def player_name_counts(profiles: DataFrame) -> DataFrame:
    """Rows per exact name (NULL names form one group); a profile loaded twice counts twice."""
    return profiles.groupBy("name").agg(F.count(F.lit(1)).alias("player_count"))


def player_stats_checks(table: str) -> list[Check]:
    """Checks declared on the name-count table ``table``."""
    return [
        Check("not_null", "name", blocking=False),
        Check("unique", "name", blocking=False),
        Check("not_null", "player_count", blocking=False),
        Check("positive", "player_count", blocking=False),
        Check("custom", "row count greater than one",
              query=f"SELECT count(*) > 1 FROM {table}", expected=1, blocking=False),
    ]


PLAYER_NAME_COUNTS_SQL = "SELECT name, CAST(count(*) AS BIGINT) AS player_count FROM player_profiles GROUP BY name"

PLAYER_PROFILES_LOAD_SQL = """
SELECT player_id, username, name, followers, status FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC, username NULLS FIRST,
    name NULLS FIRST, title NULLS FIRST, followers NULLS FIRST, country NULLS FIRST, joined NULLS FIRST,
    last_online NULLS FIRST, status NULLS FIRST, is_streamer NULLS FIRST) AS rn
  FROM player_profiles)
WHERE rn = 1
"""
