"""Player market reports over the per-player market profiles, plus column
profiling of a raw table.

Each report is one aggregation (or one aggregation and a join back for the
box-plot whiskers).  Whole-table scalars such as the histogram range and
the grand means are scalar subqueries, so no data passes through the
driver and no cross join is planned.  Top-ten lists use ``orderBy().limit``,
which Spark runs as a per-partition top-k followed by a merge of k rows per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.config import PLAYERS


def basic_stats(profiles: DataFrame) -> DataFrame:
    return profiles.agg(
        F.count(F.lit(1)).alias("total_players"),
        F.count_distinct("club").alias("unique_clubs"),
        F.avg("value").alias("avg_market_value"),
        F.max("value").alias("max_market_value"))


def _ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    from touchline.operators.ordering import numbered
    return numbered(df, order, name)


def position_counts(profiles: DataFrame) -> DataFrame:
    counts = (profiles.filter(F.col("position").isNotNull())
              .groupBy("position").agg(F.count(F.lit(1)).alias("players")))
    return _ranked(counts, [F.desc("players"), F.asc("position")])


def position_value_stats(profiles: DataFrame) -> DataFrame:
    return (profiles.filter(F.col("position").isNotNull()).groupBy("position").agg(
        F.bround(F.avg("value"), 2).alias("mean_value"),
        F.bround(F.median("value"), 2).alias("median_value"),
        F.count(F.lit(1)).alias("value_count")))


def value_by_age(profiles: DataFrame) -> DataFrame:
    return (profiles.filter(F.col("age").isNotNull()).groupBy("age").agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("players")))


def club_value_stats(profiles: DataFrame) -> DataFrame:
    return (profiles.filter(F.col("club").isNotNull()).groupBy("club").agg(
        F.count(F.lit(1)).alias("players"),
        F.bround(F.avg("value"), 2).alias("mean_value"),
        F.sum("value").alias("total_value")))


def value_histogram(profiles: DataFrame, bins: int = PLAYERS.histogram_bins) -> DataFrame:
    """Equal-width bins from the smallest to the largest value; the last bin
    is closed, empty bins count 0, and a constant column fills bin 1."""
    spark = profiles.sparkSession
    vals = profiles.select(F.col("value").cast("double").alias("v")).filter(
        F.col("v").isNotNull())
    ends = vals.select(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = ends["lo"], ends["hi"]
    width = F.try_divide(hi - lo, F.lit(float(bins)))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.floor(F.try_divide(F.col("v") - lo, width)) + 1).cast("int")))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("players"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = edges.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper",
                    F.coalesce("players", F.lit(0)).cast("bigint").alias("players")))


def value_box_stats(profiles: DataFrame) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier count
    per position.  One exact percentile aggregate, then one pass joined
    with the per-position bounds."""
    vals = profiles.filter(F.col("position").isNotNull() & F.col("value").isNotNull())
    q = vals.groupBy("position").agg(
        F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q = q.select("position", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
    q = (q.withColumn("__lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
         .withColumn("__hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    v = F.col("value")
    inside = (v >= F.col("__lo")) & (v <= F.col("__hi"))
    whisk = vals.join(q.select("position", "__lo", "__hi"), "position").groupBy("position").agg(
        F.min(F.when(inside, v)).alias("whisker_low"),
        F.max(F.when(inside, v)).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(1)).cast("bigint").alias("outliers"))
    return q.join(whisk, "position").select("position", "q1", "median", "q3",
                                            "whisker_low", "whisker_high", "outliers")


def approx_position_value_quantiles(profiles: DataFrame, accuracy: int = 10_000,
                                    grid: int = 1_000) -> DataFrame:
    """Approximate quartiles and 90th percentile per position.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy of the group size), so it scales to any group size.  The
    sketch answers with the value at rank ceil(q * n) - 1, while the wanted
    rank is p * (n - 1); so it is asked for a grid of ``grid + 1``
    probabilities and, per group, the grid point landing on rank
    round(p * (n - 1)) is taken.  That is exact for groups up to ``grid``
    values and within about (1 / grid + 1 / accuracy) of the group size above.
    """
    vals = profiles.filter(F.col("position").isNotNull() & F.col("value").isNotNull())
    q = vals.groupBy("position").agg(
        F.count(F.lit(1)).alias("players"),
        F.percentile_approx("value", F.lit([j / grid for j in range(grid + 1)]),
                            accuracy).alias("q"))
    n = F.col("players")

    def at(p: float):
        k = F.round(F.lit(p) * (n - 1))
        j = F.least(F.lit(grid), F.floor(k * grid / n) + 1)
        return F.element_at("q", (j + 1).cast("int")).cast("bigint")

    return q.select("position", "players", *[at(p).alias(name) for p, name in
                                              ((0.25, "p25"), (0.5, "p50"),
                                               (0.75, "p75"), (0.9, "p90"))])


CORRELATION_VARIABLES = ["age", "height_in_cm", "value", "max_transfer_fee"]


def value_correlation_matrix(profiles: DataFrame,
                             variables: list[str] = CORRELATION_VARIABLES) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are
    non-null; null with fewer than two rows or zero variance.

    One aggregate computes the co-moments of each unordered pair once (the
    matrix is symmetric); the result is unpivoted to one row per ordered
    pair.
    """
    data = profiles.select(*[F.col(c).cast("double").alias(c) for c in variables])
    cells, aggs = [], []
    for i, a in enumerate(variables):
        for b in variables[i:]:
            k = len(aggs)
            x, y = F.col(a), F.col(b)
            aggs += [F.regr_sxy(y, x).alias(f"sxy{k}"), F.regr_sxx(y, x).alias(f"sxx{k}"),
                     F.regr_syy(y, x).alias(f"syy{k}"), F.regr_count(y, x).alias(f"n{k}")]
            cells.append((a, b, k))
    one = data.agg(*aggs)
    rows = []
    for a, b, k in cells:
        corr = F.try_divide(F.col(f"sxy{k}"), F.sqrt(F.col(f"sxx{k}") * F.col(f"syy{k}")))
        for va, vb in {(a, b), (b, a)}:
            rows.append(F.struct(F.lit(va).alias("var_a"), F.lit(vb).alias("var_b"),
                                 corr.alias("corr"), F.col(f"n{k}").alias("pairs")))
    out = one.select(F.inline(F.array(*rows)))
    return out.select("var_a", "var_b",
                      F.when(F.isnan("corr"), F.lit(None)).otherwise(F.col("corr"))
                      .cast("double").alias("corr"), "pairs")


def top_by(df: DataFrame, order: list[Column], n: int = PLAYERS.top_n) -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_valuable_players(profiles: DataFrame, n: int = PLAYERS.top_n) -> DataFrame:
    top = top_by(profiles.filter(F.col("value").isNotNull()),
                 [F.desc("value"), F.asc("player_id")], n)
    return top.select("rank", "player_id", "name", "club", "value")


def top_clubs_by_value(profiles: DataFrame, n: int = PLAYERS.top_n) -> DataFrame:
    top = top_by(club_value_stats(profiles), [F.desc("total_value"), F.asc("club")], n)
    return top.select("rank", "club", "players", "mean_value", "total_value")


def top_nationalities(profiles: DataFrame, n: int = PLAYERS.top_n) -> DataFrame:
    counts = (profiles.filter(F.col("country").isNotNull()).groupBy("country")
              .agg(F.count(F.lit(1)).alias("players")))
    return top_by(counts, [F.desc("players"), F.asc("country")], n).select(
        "rank", "country", "players")


def top_transfer_fees(profiles: DataFrame, n: int = PLAYERS.top_n) -> DataFrame:
    ok = profiles.filter(F.col("name").isNotNull() & F.col("max_transfer_fee").isNotNull())
    return top_by(ok, [F.desc("max_transfer_fee"), F.asc("player_id")], n).select(
        "rank", "player_id", "name", "max_transfer_fee")


# --- column profiling of a raw table -------------------------------------

def _missing(field: T.StructField, empty_strings: bool) -> Column:
    c = F.col(field.name)
    cond = c.isNull()
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(c)
    if empty_strings and isinstance(field.dataType, T.StringType):
        cond = cond | (c == "")
    if empty_strings and isinstance(field.dataType, T.ArrayType):
        cond = cond | (F.size(c) == 0)
    return cond


def missing_value_report(df: DataFrame) -> DataFrame:
    """Count and share of missing values (null, empty string, NaN) per
    column, affected columns only.  One aggregate over the table."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(_missing(f, True)).alias(f"__m{i}")
                      for i, f in enumerate(fields)])
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                               F.col(f"__m{i}").alias("missing_count"))
                      for i, f in enumerate(fields)])
    out = counts.select("__rows", F.inline(pairs))
    return (out.filter(F.col("missing_count") > 0)
            .select("column_name", "missing_count",
                    F.bround(100.0 * F.col("missing_count") / F.col("__rows"), 2)
                    .alias("missing_pct")))


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, Spark SQL type, null count (NaN counts for
    doubles), and the table's row and column counts."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(_missing(f, False)).alias(f"__n{i}")
                      for i, f in enumerate(fields)])
    info = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.lit(i + 1).alias("position"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"__n{i}").alias("null_count"))
                     for i, f in enumerate(fields)])
    out = counts.select("__rows", F.inline(info))
    return out.select("column_name", F.col("position").cast("int"), "data_type",
                      F.col("null_count").cast("bigint"),
                      F.col("__rows").alias("row_count"),
                      F.lit(len(fields)).cast("int").alias("column_count"))


def _double_text(c: Column) -> Column:
    """Shortest decimal text of a double with a fractional digit and no
    exponent: Spark's text form, with scientific notation expanded."""
    s = c.cast("string")
    mant = F.regexp_extract(s, r"^(-?)(\d+)\.?(\d*)E(-?\d+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)(\d+)\.?(\d*)E(-?\d+)$", 1)
    ip = F.regexp_extract(s, r"^(-?)(\d+)\.?(\d*)E(-?\d+)$", 2)
    fp = F.regexp_extract(s, r"^(-?)(\d+)\.?(\d*)E(-?\d+)$", 3)
    ex = F.regexp_extract(s, r"^(-?)(\d+)\.?(\d*)E(-?\d+)$", 4).cast("int")
    digits = F.concat(ip, fp)
    point = F.length(ip) + ex
    ndig = F.length(digits)
    int_part = F.when(point >= ndig, F.concat(digits, F.repeat(F.lit("0"), point - ndig))) \
        .when(point <= 0, F.lit("0")).otherwise(F.substring(digits, F.lit(1), point))
    frac_part = F.when(point >= ndig, F.lit("")) \
        .when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)) \
        .otherwise(F.substring(digits, point + 1, ndig))
    int_part = F.regexp_replace(int_part, r"^0+(?=\d)", "")
    frac_part = F.regexp_replace(frac_part, r"0+$", "")
    frac_part = F.when(frac_part == "", F.lit("0")).otherwise(frac_part)
    expanded = F.concat(sign, int_part, F.lit("."), frac_part)
    return F.when(mant != "", expanded).otherwise(s)


def export_text(df: DataFrame, missing: str = "N/A") -> DataFrame:
    """Every column as text for export; null, empty strings and NaN become
    ``missing``.  Timestamps print as yyyy-MM-dd HH:mm:ss in the session
    zone, doubles in plain decimal notation."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            text = c
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            text = _double_text(c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(f.dataType, T.ArrayType):
            if isinstance(f.dataType.elementType, (T.DoubleType, T.FloatType)):
                text = F.array_join(F.transform(c, _double_text), ", ")
            else:
                text = F.array_join(F.transform(c, lambda x: x.cast("string")), ", ")
        else:
            text = c.cast("string")
        cols.append(F.when(_missing(f, True), F.lit(missing)).otherwise(text).alias(f.name))
    return df.select(*cols)
