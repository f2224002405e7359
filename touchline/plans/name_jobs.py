"""Jobs that match feed team names to history team names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import names as NM
from touchline.sources.tables import Tables


def alias_resolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return NM.alias_resolved_names(t.fixtures, t.team_aliases)


def club_prefix_stripped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return NM.club_prefix_stripped_names(t.fixtures, t.team_aliases)


def team_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return NM.team_name_tokens(Tables(spark, data_dir).teams)


def resolve_feed_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return NM.resolve_feed_team_names(t.fixtures, t.team_aliases, t.teams)


def unmatched_feed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return NM.unmatched_feed_names(t.fixtures, t.team_aliases, t.teams)


# --- reference SQL (DuckDB, over views named like the tables) -------------

FEED_NAMES_SQL = """
SELECT DISTINCT n AS feed_name
FROM (SELECT home_team AS n FROM fixtures UNION ALL SELECT away_team FROM fixtures) x
WHERE n IS NOT NULL
"""

ALIAS_MAP_SQL = """
SELECT feed_name, min(history_name) AS history_name FROM team_aliases GROUP BY feed_name
"""

ALIAS_RESOLVED_NAMES_SQL = f"""
SELECT n.feed_name, coalesce(a.history_name, n.feed_name) AS resolved_name,
       a.feed_name IS NOT NULL AS aliased
FROM ({FEED_NAMES_SQL}) n LEFT JOIN ({ALIAS_MAP_SQL}) a ON a.feed_name = n.feed_name
"""


def _strip_sql(col: str) -> str:
    s1 = f"CASE WHEN starts_with({col}, 'AFC ') THEN replace({col}, 'AFC ', '') ELSE {col} END"
    s2 = f"CASE WHEN starts_with({s1}, 'FC ') THEN replace({s1}, 'FC ', '') ELSE {s1} END"
    return (f"CASE WHEN starts_with({s2}, '& Hove') THEN replace({s2}, '& Hove', '') "
            f"ELSE {s2} END")


CLUB_PREFIX_STRIPPED_NAMES_SQL = f"""
SELECT n.feed_name,
       CASE WHEN a.feed_name IS NOT NULL THEN a.history_name
            ELSE {_strip_sql("n.feed_name")} END AS lookup_name
FROM ({FEED_NAMES_SQL}) n LEFT JOIN ({ALIAS_MAP_SQL}) a ON a.feed_name = n.feed_name
"""


def tokens_sql(col: str) -> str:
    s = f"lower({col})"
    for word in ("afc", "fc", "united", "city", "albion"):
        s = f"replace({s}, '{word}', '')"
    s = f"replace({s}, '&', ' ')"
    return (f"list_sort(list_distinct(list_filter(string_split_regex({s}, '\\s+'), "
            f"lambda x: x <> '')))")


TEAM_NAME_TOKENS_SQL = f"""
SELECT team_name, {tokens_sql("team_name")} AS tokens
FROM (SELECT DISTINCT team_name FROM teams WHERE team_name IS NOT NULL) t
"""

RESOLVE_FEED_TEAM_NAMES_SQL = f"""
WITH names AS ({FEED_NAMES_SQL}), amap AS ({ALIAS_MAP_SQL}),
cands AS (SELECT DISTINCT team_name FROM teams WHERE team_name IS NOT NULL),
alias AS (
  SELECT n.feed_name, a.history_name AS resolved_name, 'alias' AS method,
         NULL::INTEGER AS overlap, NULL::INTEGER AS ties
  FROM names n JOIN amap a ON a.feed_name = n.feed_name),
exact AS (
  SELECT n.feed_name, n.feed_name AS resolved_name, 'exact' AS method,
         NULL::INTEGER AS overlap, NULL::INTEGER AS ties
  FROM names n JOIN cands c ON c.team_name = n.feed_name
  WHERE n.feed_name NOT IN (SELECT feed_name FROM amap)),
pending AS (
  SELECT feed_name, {tokens_sql("feed_name")} AS tokens FROM names
  WHERE feed_name NOT IN (SELECT feed_name FROM amap)
    AND feed_name NOT IN (SELECT team_name FROM cands)),
ctok AS (SELECT team_name, {tokens_sql("team_name")} AS tokens FROM cands),
ov AS (
  SELECT p.feed_name, c.team_name, len(list_intersect(p.tokens, c.tokens)) AS overlap
  FROM pending p CROSS JOIN ctok c),
best AS (SELECT feed_name, max(overlap) AS m FROM ov GROUP BY feed_name HAVING max(overlap) >= 1),
tok AS (
  SELECT ov.feed_name, min(ov.team_name) AS resolved_name, 'tokens' AS method,
         CAST(best.m AS INTEGER) AS overlap, CAST(count(*) AS INTEGER) AS ties
  FROM ov JOIN best ON best.feed_name = ov.feed_name AND ov.overlap = best.m
  GROUP BY ov.feed_name, best.m)
SELECT * FROM alias UNION ALL SELECT * FROM exact UNION ALL SELECT * FROM tok
"""

UNMATCHED_FEED_NAMES_SQL = f"""
WITH l AS ({CLUB_PREFIX_STRIPPED_NAMES_SQL}),
cands AS (SELECT DISTINCT team_name FROM teams WHERE team_name IS NOT NULL),
missing AS (SELECT * FROM l WHERE lookup_name NOT IN (SELECT team_name FROM cands))
SELECT m.feed_name, m.lookup_name,
       coalesce(list_sort(list(c.team_name) FILTER (WHERE c.team_name IS NOT NULL)),
                []::VARCHAR[]) AS suggestions
FROM missing m LEFT JOIN cands c
  ON starts_with(lower(c.team_name), substr(lower(m.lookup_name), 1, 4))
GROUP BY m.feed_name, m.lookup_name
"""
