"""Player jobs: deduplication, consolidation, the combined export, profiles
and the market report."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import player_checks as PC
from touchline.operators import players as PL
from touchline.operators import reports as R
from touchline.operators import similar_players as SP
from touchline.session import job_dir, source_tag
from touchline.sources import csv_import, files
from touchline.sources.tables import Tables

log = logging.getLogger(__name__)

# The player files in merge order.  Other tables found with a player_id
# column follow them by name; tables without one are skipped.
PLAYER_TABLES = ["player_valuations", "players", "transfers"]


def dedupe_players_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.greatest_rows(Tables(spark, data_dir).players)


def latest_player_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.latest_valuations(Tables(spark, data_dir).player_valuations)


def recent_club_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.recent_club_history(Tables(spark, data_dir).player_valuations)


def player_max_transfer_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.recent_fees(Tables(spark, data_dir).transfers)


def player_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.player_ages(Tables(spark, data_dir).players)


def export_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.export_text(Tables(spark, data_dir).players)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.missing_value_report(Tables(spark, data_dir).players)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.table_profile(Tables(spark, data_dir).players)


def _row_counts(named: dict[str, DataFrame]) -> dict[str, int]:
    return {name: df.count() for name, df in named.items()}


def player_consolidation(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Find the player tables, keep one row per player in each, full-outer
    merge them on player_id, replace the stored table and return it."""
    discovered = dict(files.discover_tables(spark, data_dir, "player_id"))
    order = ([n for n in PLAYER_TABLES if n in discovered]
             + [n for n in discovered if n not in PLAYER_TABLES])
    found = [(name, discovered[name]) for name in order]
    merged = PL.merge_on_key(found, "player_id")
    out = output_dir or job_dir(spark, "player_consolidation", source_tag(data_dir))
    files.write_parquet(merged, out)
    stored = spark.read.parquet(out)
    counts = _row_counts({name: df for name, df in found})
    counts["output"] = stored.count()
    log.info("player consolidation rows %s, %d output columns", counts, len(stored.columns))
    return stored


def import_player_files(spark: SparkSession, folder: str, output_dir: str) -> dict[str, DataFrame]:
    """Store every CSV delivery below ``folder`` that has a player_id column as a typed table.

    Others are skipped.  Each file's row count, or that it was skipped, goes to the table
    ``_files`` beside the imported ones and to the log.
    """
    tables, report = {}, []
    for delivery in csv_import.find_deliveries(spark, folder):
        if "player_id" not in delivery.columns:
            report += [(path, delivery.name, None) for path in delivery.files]
            continue
        name = delivery.name if delivery.name not in tables else f"{delivery.name}-{len(tables)}"
        files.write_parquet(csv_import.read_delivery(spark, delivery), f"{output_dir}/{name}")
        tables[name] = spark.read.parquet(f"{output_dir}/{name}")
        counts = dict(csv_import.rows_by_file(spark, delivery))
        report += [(path, name, counts.get(path, 0)) for path in delivery.files]
    files.write_parquet(spark.createDataFrame(report, "path string, table string, rows long"), f"{output_dir}/_files")
    for path, name, rows in report:
        log.info("%s: %s", path, "skipped, no player_id column" if rows is None else f"{rows} rows for {name}")
    return tables


def combined_player_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return PL.combine_player_tables(t.player_valuations, t.players, t.transfers)


def combined_player_export(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Join every valuation, players row and transfer of each player, store
    the rows, export them as one CSV file with a header and report the row
    counts.

    The join runs once: its rows are stored as Parquet, from which the CSV is
    written and the rows are counted.  Each row repeats its player's texts, so the
    CSV is gzipped: plain text would take many times the space.
    """
    t = Tables(spark, data_dir)
    combined = PL.combine_player_tables(t.player_valuations, t.players, t.transfers)
    out = output_dir or job_dir(spark, "combined_player_export", source_tag(data_dir))
    files.write_parquet(combined, out + "/rows")
    stored = spark.read.parquet(out + "/rows")
    files.write_single_csv(stored, out + "/combined_players.csv.gz")
    counts = _row_counts({"player_valuations": t.player_valuations, "players": t.players,
                          "transfers": t.transfers})
    counts["output"] = stored.count()
    log.info("combined player export rows %s", counts)
    return stored


def player_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return PL.player_profiles(t.player_valuations, t.players, t.transfers)


def player_profile_build(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Build the profiles, store them with typed nulls, report missing
    values and export ten CSV parts with N/A for missing values."""
    out = output_dir or job_dir(spark, "player_profile_build", source_tag(data_dir))
    files.write_parquet(player_profile_table(spark, data_dir), out + "/profiles")
    stored = spark.read.parquet(out + "/profiles")
    report = R.missing_value_report(stored)
    for row in report.orderBy("column_name").collect():
        log.info("missing %s: %d (%.2f%%)", row.column_name, row.missing_count,
                 row.missing_pct)
    files.write_csv_parts(R.export_text(stored), out + "/export", 10)
    return stored


def market_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return PL.market_profiles(t.player_valuations, t.players, t.transfers)


def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(market_profiles(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


player_basic_stats = _report(R.basic_stats)
position_counts = _report(R.position_counts)
position_value_stats = _report(R.position_value_stats)
value_by_age = _report(R.value_by_age)
club_value_stats = _report(R.club_value_stats)
value_histogram = _report(R.value_histogram)
value_box_stats = _report(R.value_box_stats)
value_correlation_matrix = _report(R.value_correlation_matrix)
top_valuable_players = _report(R.top_valuable_players)
top_clubs_by_value = _report(R.top_clubs_by_value)
top_nationalities = _report(R.top_nationalities)
top_transfer_fees = _report(R.top_transfer_fees)
approx_position_value_quantiles = _report(R.approx_position_value_quantiles)

MARKET_REPORTS = {
    "basic_stats": R.basic_stats,
    "position_counts": R.position_counts,
    "position_value_stats": R.position_value_stats,
    "value_by_age": R.value_by_age,
    "club_value_stats": R.club_value_stats,
    "value_histogram": R.value_histogram,
    "value_box_stats": R.value_box_stats,
    "top_valuable_players": R.top_valuable_players,
    "top_clubs_by_value": R.top_clubs_by_value,
    "top_nationalities": R.top_nationalities,
    "value_correlation_matrix": R.value_correlation_matrix,
    "top_transfer_fees": R.top_transfer_fees,
}


def player_market_report(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """The whole market report.

    The profiles are built once and stored (cutting their lineage), every
    report is computed from the stored profiles and written as a small CSV
    report, and the result lists each report with its row count.
    """
    from concurrent.futures import ThreadPoolExecutor
    out = output_dir or job_dir(spark, "player_market_report", source_tag(data_dir))
    files.write_parquet(market_profiles(spark, data_dir), out + "/profiles")
    profiles = spark.read.parquet(out + "/profiles")

    def run(item):
        name, fn = item
        # Reports hold one row per position, club, age or bin: small outputs.
        fn(profiles).coalesce(1).write.mode("overwrite").option("header", True).csv(
            f"{out}/reports/{name}")

    # The reports are independent jobs over the same stored profiles; Spark
    # schedules their stages side by side.
    with ThreadPoolExecutor(max_workers=len(MARKET_REPORTS)) as pool:
        list(pool.map(run, MARKET_REPORTS.items()))
    written = spark.read.option("header", True).csv(
        [f"{out}/reports/{name}" for name in MARKET_REPORTS])
    folder = F.regexp_extract(F.input_file_name(), r"/reports/([^/]+)/", 1)
    return (written.select(folder.alias("report")).groupBy("report")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("path", F.concat(F.lit(out + "/reports/"), F.col("report"))))


def player_file_validation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Findings per player file, reason and player.

    Each flagged row is stored, unchanged and with its reasons, in a quarantine table
    named like its source; the findings are counted from these.
    """
    t = Tables(spark, data_dir)
    out = output_dir or job_dir(spark, "player_file_validation", source_tag(data_dir))
    broken = {"player_valuations": PC.broken_valuations(t.player_valuations, t.players, t.competitions),
              "players": PC.broken_players(t.players, t.competitions),
              "transfers": PC.broken_transfers(t.transfers, t.players)}
    for source, rows in broken.items():
        files.write_parquet(rows, f"{out}/{source}")
    found = [PC.findings(source, spark.read.parquet(f"{out}/{source}")) for source in broken]
    return reduce(DataFrame.unionByName, found)


def similar_players(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    most: int = 10, cell_players: int = SP.CELL_PLAYERS) -> DataFrame:
    """For every player the ``most`` alike players of its position by age, height and value.

    Players at equal distance stand in the order of their ids.
    """
    out = output_dir or job_dir(spark, "similar_players", source_tag(data_dir))
    files.write_parquet(SP.comparable_players(Tables(spark, data_dir).players), out + "/players")
    placed, trees = SP.in_cells(spark.read.parquet(out + "/players"), cell_players)
    files.write_parquet(SP.within_cells(placed, most), out + "/within_cells")
    return SP.similar_players(spark.read.parquet(out + "/within_cells"), trees, most)


# --- reference SQL (DuckDB, over views named like the tables) -------------

def _columns(table: str) -> list[tuple[str, str]]:
    """(name, type) of a flat declared table layout."""
    from touchline import schemas
    pairs = [p.strip().split(" ", 1) for p in schemas.ddl(table).split(",")]
    return [(n, t) for n, t in pairs]


_P = [n for n, _ in _columns("PLAYERS")]
_V = [n for n, _ in _columns("PLAYER_VALUATIONS")]
_T = [n for n, _ in _columns("TRANSFERS")]
_TRANSFER_ORDER = ["transfer_date", "transfer_fee", "to_club_id", "from_club_id",
                   "transfer_season", "from_club_name", "to_club_name", "market_value_in_eur",
                   "player_name"]


def _desc(cols: list[str], alias: str = "") -> str:
    return ", ".join(f"{alias}{c} DESC NULLS LAST" for c in cols)


CLEAN_PLAYERS_SQL = """
SELECT * REPLACE (CASE WHEN isnan(height_in_cm) THEN NULL ELSE height_in_cm END AS height_in_cm)
FROM players WHERE player_id IS NOT NULL
"""

DEDUPE_PLAYERS_BY_KEY_SQL = f"""
SELECT * FROM ({CLEAN_PLAYERS_SQL}) p
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY {_desc(_P)}) = 1
"""

LATEST_PLAYER_VALUATION_SQL = f"""
SELECT * FROM player_valuations WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY {_desc(_V[1:])}) = 1
"""

_RANKED_VALUATIONS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY {_desc(_V[1:])}) AS rk
FROM (SELECT DISTINCT * FROM player_valuations WHERE player_id IS NOT NULL) v
"""

RECENT_CLUB_HISTORY_SQL = f"""
SELECT player_id, list(current_club_id ORDER BY rk) AS club_history,
       list(market_value_in_eur ORDER BY rk) AS value_history
FROM ({_RANKED_VALUATIONS_SQL}) r WHERE rk <= 5 GROUP BY player_id
"""

_RANKED_TRANSFERS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY {_desc(_TRANSFER_ORDER)}) AS rk
FROM (SELECT DISTINCT * FROM transfers WHERE player_id IS NOT NULL) t
"""

PLAYER_MAX_TRANSFER_FEE_SQL = f"""
SELECT player_id,
       coalesce(list(transfer_fee ORDER BY rk) FILTER (WHERE rk <= 5 AND transfer_fee IS NOT NULL),
                []::DOUBLE[]) AS fee_history,
       max(transfer_fee) FILTER (WHERE rk <= 5) AS max_transfer_fee
FROM ({_RANKED_TRANSFERS_SQL}) r GROUP BY player_id
"""

_AGE_EXACT = ("(epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us({col}))"
              " / 1e6 / (365.25 * 86400)")

PLAYER_AGES_SQL = f"""
SELECT player_id, date_of_birth, {_AGE_EXACT.format(col="date_of_birth")} AS age_exact,
       CAST(round_even({_AGE_EXACT.format(col="date_of_birth")}, 0) AS BIGINT) AS age
FROM ({DEDUPE_PLAYERS_BY_KEY_SQL}) p
"""


def _missing_sql(name: str, typ: str, empty: bool) -> str:
    cond = f"{name} IS NULL"
    if typ == "double":
        cond += f" OR isnan({name})"
    if empty and typ == "string":
        cond += f" OR {name} = ''"
    return cond


MISSING_VALUE_REPORT_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {_missing_sql(n, t, True)}) "
    f"AS missing_count, round_even(100.0 * count(*) FILTER (WHERE {_missing_sql(n, t, True)})"
    f" / count(*), 2)::DOUBLE AS missing_pct FROM players"
    for n, t in _columns("PLAYERS")) + ") x WHERE missing_count > 0"

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, {i + 1} AS position, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {_missing_sql(n, t, False)}) AS null_count, "
    f"count(*) AS row_count, {len(_P)} AS column_count FROM players"
    for i, (n, t) in enumerate(_columns("PLAYERS")))


def _text_sql(name: str, typ: str) -> str:
    if typ == "string":
        text = name
    elif typ == "timestamp":
        text = f"strftime({name}, '%Y-%m-%d %H:%M:%S')"
    else:
        text = f"CAST({name} AS VARCHAR)"
    return f"CASE WHEN {_missing_sql(name, typ, True)} THEN 'N/A' ELSE {text} END AS {name}"


EXPORT_FILL_MISSING_SQL = "SELECT " + ", ".join(
    _text_sql(n, t) for n, t in _columns("PLAYERS")) + " FROM players"

_GREATEST_VALUATIONS_SQL = f"""
SELECT * FROM player_valuations WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY {_desc(_V[1:])}) = 1
"""

_GREATEST_TRANSFERS_SQL = f"""
SELECT * FROM transfers WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY {_desc(_T[1:])}) = 1
"""


def _player_cols(alias: str) -> str:
    return ", ".join(f"{alias}.{c} AS stats_{c}" if c in ("current_club_id", "market_value_in_eur")
                     else f"{alias}.{c}" for c in _P[1:])


def _transfer_cols(alias: str) -> str:
    return ", ".join(f"{alias}.{c} AS transfers_{c}" if c == "market_value_in_eur"
                     else f"{alias}.{c}" for c in _T[1:])


PLAYER_CONSOLIDATION_SQL = f"""
WITH v AS ({_GREATEST_VALUATIONS_SQL}), p AS ({DEDUPE_PLAYERS_BY_KEY_SQL}),
t AS ({_GREATEST_TRANSFERS_SQL}),
vp AS (SELECT coalesce(v.player_id, p.player_id) AS player_id,
              {", ".join(f"v.{c}" for c in _V[1:])}, {_player_cols("p")}
       FROM v FULL OUTER JOIN p ON v.player_id = p.player_id)
SELECT coalesce(vp.player_id, t.player_id) AS player_id, vp.* EXCLUDE (player_id),
       {_transfer_cols("t")}
FROM vp FULL OUTER JOIN t ON vp.player_id = t.player_id
"""

COMBINED_PLAYER_EXPORT_SQL = f"""
SELECT v.*, {_player_cols("p")}, {_transfer_cols("t")}
FROM player_valuations v
JOIN (SELECT * REPLACE (CASE WHEN isnan(height_in_cm) THEN NULL ELSE height_in_cm END
                        AS height_in_cm) FROM players) p ON p.player_id = v.player_id
JOIN transfers t ON t.player_id = v.player_id
WHERE v.player_id IS NOT NULL
"""

PLAYER_PROFILE_BUILD_SQL = f"""
WITH v AS (
  SELECT * FROM player_valuations WHERE player_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY {_desc(_V[1:])}) = 1),
p AS ({DEDUPE_PLAYERS_BY_KEY_SQL}),
t AS (
  SELECT * FROM transfers WHERE player_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY {_desc(_TRANSFER_ORDER)}) = 1),
clubs AS (SELECT player_id, club_history FROM ({RECENT_CLUB_HISTORY_SQL}) c),
pos AS (
  SELECT player_id, coalesce(list_sort(list(DISTINCT sub_position)
                                      FILTER (WHERE sub_position IS NOT NULL)),
                             []::VARCHAR[]) AS position_history
  FROM players WHERE player_id IS NOT NULL GROUP BY player_id),
fees AS ({PLAYER_MAX_TRANSFER_FEE_SQL})
SELECT v.*, {_player_cols("p")}, {_transfer_cols("t")},
       clubs.club_history AS current_club_id_history, pos.position_history,
       fees.fee_history AS transfer_fee_history,
       CAST(round_even({_AGE_EXACT.format(col="p.date_of_birth")}, 0) AS BIGINT) AS age,
       fees.max_transfer_fee
FROM v JOIN p USING (player_id) JOIN t USING (player_id) JOIN clubs USING (player_id)
JOIN pos USING (player_id) JOIN fees USING (player_id)
"""

MARKET_PROFILES_SQL = f"""
WITH p AS ({DEDUPE_PLAYERS_BY_KEY_SQL}),
val AS (SELECT player_id, arg_max(market_value_in_eur, (date, market_value_in_eur)) AS value
        FROM player_valuations WHERE player_id IS NOT NULL GROUP BY player_id),
fees AS ({PLAYER_MAX_TRANSFER_FEE_SQL})
SELECT p.player_id, p.sub_position AS position, p.current_club_name AS club, p.name,
       p.country_of_citizenship AS country, p.date_of_birth, p.height_in_cm, val.value,
       fees.max_transfer_fee,
       CAST(round_even({_AGE_EXACT.format(col="p.date_of_birth")}, 0) AS BIGINT) AS age
FROM p JOIN val USING (player_id) JOIN fees USING (player_id)
"""

_PROF = f"({MARKET_PROFILES_SQL}) prof"

PLAYER_BASIC_STATS_SQL = f"""
SELECT count(*) AS total_players, count(DISTINCT club) AS unique_clubs,
       avg(value)::DOUBLE AS avg_market_value, max(value) AS max_market_value FROM {_PROF}
"""

POSITION_COUNTS_SQL = f"""
SELECT position, count(*) AS players,
       CAST(row_number() OVER (ORDER BY count(*) DESC, position) AS INTEGER) AS rank
FROM {_PROF} WHERE position IS NOT NULL GROUP BY position
"""

POSITION_VALUE_STATS_SQL = f"""
SELECT position, round_even(avg(value), 2)::DOUBLE AS mean_value,
       round_even(median(value), 2)::DOUBLE AS median_value, count(*) AS value_count
FROM {_PROF} WHERE position IS NOT NULL GROUP BY position
"""

VALUE_BY_AGE_SQL = f"""
SELECT age, avg(value)::DOUBLE AS mean_value, count(*) AS players
FROM {_PROF} WHERE age IS NOT NULL GROUP BY age
"""

CLUB_VALUE_STATS_SQL = f"""
SELECT club, count(*) AS players, round_even(avg(value), 2)::DOUBLE AS mean_value,
       CAST(sum(value) AS BIGINT) AS total_value
FROM {_PROF} WHERE club IS NOT NULL GROUP BY club
"""

VALUE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT value::DOUBLE AS v FROM {_PROF} WHERE value IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50.0 AS w FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1
                  ELSE least(50, CAST(floor((v - lo) / w) AS INTEGER) + 1) END AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT bins.bin, lo + (bins.bin - 1) * w AS lower, lo + bins.bin * w AS upper,
       coalesce(c.n, 0) AS players
FROM bins CROSS JOIN s LEFT JOIN c ON c.bin = bins.bin
"""

VALUE_BOX_STATS_SQL = f"""
WITH v AS (SELECT position, value FROM {_PROF} WHERE position IS NOT NULL AND value IS NOT NULL),
q AS (SELECT position, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY position),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.position, b.q1::DOUBLE AS q1, b.median::DOUBLE AS median, b.q3::DOUBLE AS q3,
       min(v.value) FILTER (WHERE v.value >= b.lo AND v.value <= b.hi) AS whisker_low,
       max(v.value) FILTER (WHERE v.value >= b.lo AND v.value <= b.hi) AS whisker_high,
       count(*) FILTER (WHERE v.value < b.lo OR v.value > b.hi) AS outliers
FROM b JOIN v USING (position) GROUP BY b.position, b.q1, b.median, b.q3
"""

_CORR_VARS = ["age", "height_in_cm", "value", "max_transfer_fee"]

VALUE_CORRELATION_MATRIX_SQL = f"WITH d AS (SELECT {', '.join(f'{c}::DOUBLE AS {c}' for c in _CORR_VARS)} FROM {_PROF}) " + " UNION ALL ".join(
    f"SELECT '{a}' AS var_a, '{b}' AS var_b, "
    f"CASE WHEN regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 "
    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS corr, "
    f"regr_count({b}, {a}) AS pairs FROM d"
    for a in _CORR_VARS for b in _CORR_VARS)

TOP_VALUABLE_PLAYERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY value DESC, player_id) AS INTEGER) AS rank,
         player_id, name, club, value FROM {_PROF} WHERE value IS NOT NULL) x
WHERE rank <= 10
"""

TOP_CLUBS_BY_VALUE_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_value DESC, club) AS INTEGER) AS rank,
         club, players, mean_value, total_value FROM ({CLUB_VALUE_STATS_SQL}) c) x
WHERE rank <= 10
"""

TOP_NATIONALITIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS rank,
         country, count(*) AS players FROM {_PROF} WHERE country IS NOT NULL
  GROUP BY country) x
WHERE rank <= 10
"""

TOP_TRANSFER_FEES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY max_transfer_fee DESC, player_id) AS INTEGER) AS rank,
         player_id, name, max_transfer_fee FROM {_PROF}
  WHERE name IS NOT NULL AND max_transfer_fee IS NOT NULL) x
WHERE rank <= 10
"""

_BIRTHS_SQL = "SELECT player_id, min(date_of_birth)::DATE AS born FROM players WHERE player_id IS NOT NULL GROUP BY player_id"

PLAYER_FILE_VALIDATION_SQL = f"""
WITH born AS ({_BIRTHS_SQL}),
dated AS (
  SELECT 'player_valuations' AS source, player_id, date, market_value_in_eur < 0 AS negative FROM player_valuations
  UNION ALL
  SELECT 'transfers', player_id, transfer_date, coalesce(transfer_fee < 0, false) OR coalesce(market_value_in_eur < 0, false)
  FROM transfers),
coded AS (
  SELECT 'player_valuations' AS source, player_id, player_club_domestic_competition_id AS code FROM player_valuations
  UNION ALL
  SELECT 'players', player_id, current_club_domestic_competition_id FROM players),
conflicting AS (
  SELECT player_id FROM (SELECT DISTINCT * FROM ({CLEAN_PLAYERS_SQL}) p) d GROUP BY player_id HAVING count(*) > 1),
findings AS (
  SELECT 'player_valuations' AS source, 'missing_player' AS reason, player_id FROM player_valuations WHERE player_id IS NULL
  UNION ALL
  SELECT source, 'unknown_player', player_id FROM dated
  WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM born)
  UNION ALL SELECT source, 'before_birth', player_id FROM dated JOIN born USING (player_id) WHERE date < born
  UNION ALL SELECT source, 'negative_amount', player_id FROM dated WHERE negative
  UNION ALL
  SELECT 'players', 'negative_amount', player_id FROM players WHERE market_value_in_eur < 0 OR highest_market_value_in_eur < 0
  UNION ALL
  SELECT source, 'unknown_competition', player_id FROM coded
  WHERE code IS NOT NULL AND code NOT IN (SELECT competition_id FROM competitions)
  UNION ALL SELECT 'players', 'conflicting_player', player_id FROM players JOIN conflicting USING (player_id)
  UNION ALL SELECT 'players', 'above_highest', player_id FROM players WHERE market_value_in_eur > highest_market_value_in_eur
  UNION ALL SELECT 'transfers', 'same_club', player_id FROM transfers WHERE from_club_id = to_club_id)
SELECT source, reason, player_id, count(*) AS bad_rows FROM findings GROUP BY ALL
"""
