"""Feature preparation, the train/test split, the outcome classifier and
its quality report.

Whole-column statistics (means, population deviations) are scalar
subqueries evaluated once; the split is a hash of the match id, so it does
not depend on partitioning or row order; the classifier is an MLlib
pipeline fitted on the training rows only.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import SPLIT_SEED, TEST_SHARE
from touchline.functions import outcomes as O
from touchline.schemas import RATINGS

CLASSES = ["draw", "loss", "win"]


def impute_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls replaced by the column mean over all rows, as doubles.  A column
    null everywhere stays null."""
    means = df.select(F.struct(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns])).scalar()
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), means[c]) for c in columns})


def standardize(df: DataFrame, columns: list[str]) -> DataFrame:
    """z-scores with the population deviation; a constant column becomes 0."""
    stats = df.select(F.struct(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("deviation")).alias(c)
                                 for c in columns])).scalar()
    def z(c: str) -> Column:
        mean, deviation = stats[c]["mean"], stats[c]["deviation"]
        score = F.when(deviation == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(c) - mean, deviation))
        return F.when(F.col(c).isNotNull(), score).cast("double")
    return df.withColumns({c: z(c) for c in columns})


def split_hash(match_id: Column, seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:<match_id>') as an unsigned integer."""
    text = F.concat(F.lit(f"{seed}:"), match_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def assign_split(res: DataFrame, seed: int = SPLIT_SEED,
                 test_share: float = TEST_SHARE) -> DataFrame:
    """Adds ``is_test``: true for about ``test_share`` of the rows."""
    threshold = int(test_share * 2 ** 32)
    return res.withColumn("is_test", split_hash(F.col("match_id"), seed) < F.lit(threshold))


def classification_report(pred: DataFrame, label: str = "label",
                          prediction: str = "prediction",
                          classes: list[str] = CLASSES) -> DataFrame:
    """Accuracy, per-class precision, recall, F1 and support, and macro and
    weighted averages, from one aggregate over the predictions."""
    aggs = [F.count(F.lit(1)).alias("total"),
            F.count_if(F.col(label) == F.col(prediction)).alias("correct")]
    for k in classes:
        aggs += [F.count_if((F.col(label) == k) & (F.col(prediction) == k)).alias(f"tp_{k}"),
                 F.count_if(F.col(label) == k).alias(f"sup_{k}"),
                 F.count_if(F.col(prediction) == k).alias(f"pred_{k}")]
    counts = pred.agg(*aggs)
    rows = []
    for k in classes:
        tp = F.col(f"tp_{k}").cast("double")
        p = F.coalesce(F.try_divide(tp, F.col(f"pred_{k}")), F.lit(0.0))
        r = F.coalesce(F.try_divide(tp, F.col(f"sup_{k}")), F.lit(0.0))
        f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
        rows.append((k, p, r, f1, F.col(f"sup_{k}")))
    total = F.col("total")
    acc = F.coalesce(F.try_divide(F.col("correct").cast("double"), total), F.lit(0.0))
    macro = [sum((row[i] for row in rows), F.lit(0.0)) / len(rows) for i in (1, 2, 3)]
    weighted = [F.coalesce(F.try_divide(sum((row[i] * row[4] for row in rows), F.lit(0.0)),
                                        total), F.lit(0.0)) for i in (1, 2, 3)]
    def line(name, p, r, f1, s):
        return F.struct(F.lit(name).alias("class"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))
    lines = [line(*row) for row in rows]
    lines.append(line("accuracy", F.lit(None), F.lit(None), acc, total))
    lines.append(line("macro avg", *macro, total))
    lines.append(line("weighted avg", *weighted, total))
    return counts.select(F.inline(F.array(*lines)))


def previous_meeting_prediction(res: DataFrame) -> DataFrame:
    """A rule-based stand-in classifier: the label of the latest earlier
    result with the same host and visitor, else ``win``."""
    w = Window.partitionBy("home_id", "away_id").orderBy("match_date", "match_id")
    label = O.label_outcome()
    return res.select("match_id", "home_id", "away_id", "match_date",
                      label.alias("label")).withColumn(
        "prediction", F.coalesce(F.lag("label").over(w), F.lit("win")))


TEAM_FEATURES = ["recent_gf", "recent_ga", "recent_ppg", "career_gf", "career_ga",
                 "career_ppg", "career_n"]
MODEL_FEATURES = ([f"{side}_{c}" for side in ("home", "away") for c in TEAM_FEATURES]
                  + ["h2h_n", "h2h_home_share", "h2h_away_share"]
                  + RATINGS + [c + "_away" for c in RATINGS] + ["ppg_diff", "recent_diff"])

RECENT_DAYS = 5
# Rows of a team's series, in their order within a date.
SNAPSHOT, HOST, VISITOR = range(3)


def _between_known_teams(res: DataFrame, teams: DataFrame) -> DataFrame:
    known = teams.select("team_id").distinct()
    return (res.join(known.withColumnRenamed("team_id", "home_id"), "home_id", "left_semi")
            .join(known.withColumnRenamed("team_id", "away_id"), "away_id", "left_semi"))


def _form(side: str) -> dict[str, Column]:
    """One side's features from its totals ``{side}_recent_n``, ``{side}_career_n`` and so on."""
    mean = lambda span, k: F.try_divide(F.col(f"{side}_{span}_{k}"), F.col(f"{side}_{span}_n"))
    means = {f"{side}_{span}_{c}": mean(span, k) for span in ("recent", "career")
             for c, k in (("gf", "gf"), ("ga", "ga"), ("ppg", "pts"))}
    return means | {f"{side}_career_n": F.col(f"{side}_career_n")}


def _model_features(totals: DataFrame, *keep: str | Column) -> DataFrame:
    """``keep`` and the features, from both sides' and the pair's totals and the ratings."""
    made = _form("home") | _form("away") | {
        "h2h_home_share": F.try_divide("h2h_hw", "h2h_n"), "h2h_away_share": F.try_divide("h2h_aw", "h2h_n")}
    made |= {f"{c}_diff": made[f"home_{k}_ppg"] - made[f"away_{k}_ppg"]
             for c, k in (("ppg", "career"), ("recent", "recent"))}
    return totals.select(*keep, *[made.get(c, F.col(c)).cast("double").alias(c) for c in MODEL_FEATURES])


def _with_earlier_meetings(res: DataFrame) -> DataFrame:
    """Adds how often this host met this visitor before the match's date, and who won."""
    w = Window.partitionBy("home_id", "away_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    won = lambda winner, loser: F.count_if(F.col(f"{winner}_goals") > F.col(f"{loser}_goals")).over(w)
    counts = {"h2h_n": F.count(F.lit(1)).over(w), "h2h_hw": won("home", "away"), "h2h_aw": won("away", "home")}
    return (res.select("match_id", F.unix_date("match_date").alias("day"), "home_id", "away_id",
                       "home_goals", "away_goals")
            .withColumns({k: F.when(F.col("day").isNotNull(), v) for k, v in counts.items()}))


def leak_free_features(res: DataFrame, teams: DataFrame, attrs: DataFrame) -> DataFrame:
    """Model rows: results between two known teams with features that use
    only matches dated before the match and ratings known on its date.

    Each team's matches and rating snapshots form one series, from which a single
    pass takes its form and ratings before every match.  ``recent_*`` cover the
    five previous match days, ``career_*`` all earlier ones; both frames end
    before the match's date, so a same-day match never leaks into a feature.
    Shuffles carry whole-number totals, which pack better than their means.

    The rows are hash-partitioned on match_id (into the session's shuffle partition
    count) and sorted, however the input was partitioned.
    """
    pair, known = ["h2h_n", "h2h_hw", "h2h_aw"], F.col("day").isNotNull()
    side = lambda me, other, kind: F.struct(
        F.col(f"{me}_id").alias("team_id"), F.lit(kind).alias("kind"),
        F.col(f"{me}_goals").cast("bigint").alias("gf"), F.col(f"{other}_goals").cast("bigint").alias("ga"),
        *[(F.col(c) if kind == HOST else F.lit(None).cast("bigint")).alias(c) for c in pair])
    games = _with_earlier_meetings(_between_known_teams(res, teams)).select(
        "match_id", "day", F.inline(F.array(side("home", "away", HOST), side("away", "home", VISITOR))))
    # Snapshots of a date come before its matches, larger snapshot ids later.
    snaps = attrs.select("team_id", F.unix_date("snapshot_date").alias("day"), F.lit(SNAPSHOT).alias("kind"),
                         "snapshot_id", *RATINGS)
    order = Window.partitionBy("team_id").orderBy("day", "kind", "snapshot_id")
    so_far, before = [order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)]
    played = F.col("kind") != SNAPSHOT
    last_day = F.last(F.when(played, F.col("day")), ignorenulls=True).over(before)
    series = games.unionByName(snaps, allowMissingColumns=True).withColumns(
        {c: F.last(c, ignorenulls=True).over(so_far) for c in RATINGS}
        | {"new_day": (played & ~last_day.eqNullSafe(F.col("day"))).cast("int")})
    series = series.withColumn("match_day", F.sum("new_day").over(so_far)).filter(played)
    by_day = Window.partitionBy("team_id").orderBy("match_day")
    form = {}
    for span, start in (("recent", -RECENT_DAYS), ("career", Window.unboundedPreceding)):
        w = by_day.rangeBetween(start, -1)
        form |= {f"{span}_n": F.when(known, F.count(F.lit(1)).over(w)), f"{span}_gf": F.sum("gf").over(w),
                 f"{span}_ga": F.sum("ga").over(w), f"{span}_pts": F.sum(O.result_points("gf", "ga")).over(w)}
    partitions = int(res.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = (series.select("match_id", "kind", "gf", "ga", *pair, *RATINGS, *[v.alias(k) for k, v in form.items()])
             .repartition(partitions, "match_id"))
    of = lambda kind, c: F.max(F.when(F.col("kind") == kind, F.col(c)))
    totals = sides.groupBy("match_id").agg(
        *[of(HOST, c).alias(c) for c in ["gf", "ga", *pair, *RATINGS]],
        *[of(VISITOR, c).alias(c + "_away") for c in RATINGS],
        *[of(kind, c).alias(f"{name}_{c}") for kind, name in ((HOST, "home"), (VISITOR, "away")) for c in form])
    return _model_features(totals, "match_id", O.label_outcome("gf", "ga").alias("label")).sortWithinPartitions("match_id")


def upcoming_features(pairs: DataFrame, res: DataFrame, teams: DataFrame,
                      attrs: DataFrame) -> DataFrame:
    """The same features for pairings (home_id, away_id) yet to be played,
    from all results and the newest ratings.  A side without a history, or a
    null one, has null features."""
    from touchline.operators.features import with_latest_attributes
    res = _between_known_teams(res, teams)
    side = lambda me, other: F.struct(F.col(f"{me}_id").alias("team_id"), F.col(f"{me}_goals").cast("bigint").alias("gf"),
                                      F.col(f"{other}_goals").cast("bigint").alias("ga"))
    games = res.select("match_date", F.inline(F.array(side("home", "away"), side("away", "home"))))
    newest = F.dense_rank().over(Window.partitionBy("team_id").orderBy(F.desc("match_date")))
    def form(rows: DataFrame, span: str) -> DataFrame:
        return rows.groupBy("team_id").agg(
            F.count(F.lit(1)).alias(f"{span}_n"), F.sum("gf").alias(f"{span}_gf"), F.sum("ga").alias(f"{span}_ga"),
            F.sum(O.result_points("gf", "ga")).alias(f"{span}_pts"))
    forms = form(games, "career").join(
        form(games.withColumn("newest", newest).filter(F.col("newest") <= RECENT_DAYS), "recent"), "team_id")
    met = res.groupBy("home_id", "away_id").agg(
        F.count(F.lit(1)).alias("h2h_n"), F.count_if(F.col("home_goals") > F.col("away_goals")).alias("h2h_hw"),
        F.count_if(F.col("home_goals") < F.col("away_goals")).alias("h2h_aw"))
    rows = pairs.select("home_id", "away_id").distinct().join(met, ["home_id", "away_id"], "left")
    for name in ("home", "away"):
        rows = rows.join(forms.select(*[F.col(c).alias(f"{name}_{'id' if c == 'team_id' else c}") for c in forms.columns]),
                         f"{name}_id", "left")
    none_yet = lambda c, *ids: F.when(reduce(and_, [F.col(i).isNotNull() for i in ids]), F.coalesce(c, F.lit(0)))
    rows = rows.withColumns({"h2h_n": none_yet("h2h_n", "home_id", "away_id"),
                             "home_career_n": none_yet("home_career_n", "home_id"),
                             "away_career_n": none_yet("away_career_n", "away_id")})
    return _model_features(with_latest_attributes(rows, attrs), "home_id", "away_id")


def feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("match_id", "label", "is_test")]


def _fitted(train: DataFrame, features: list[str], stages: list):
    """Mean imputation and ``stages``, fitted on the training rows only.

    The rows are taken as ``leak_free_features`` lays them out, so the fit sees the
    same partitions however its input was partitioned.  They are kept until the fit
    is done, since each stage reads them anew.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, VectorAssembler
    imputed = [f"{c}__i" for c in features]
    data = train.select(*features, O.label_code("label").cast("double").alias("label_code")).persist()
    try:
        return Pipeline(stages=[
            Imputer(strategy="mean", inputCols=features, outputCols=imputed),
            VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
            *stages]).fit(data)
    finally:
        data.unpersist()


def fit_outcome_model(train: DataFrame, features: list[str], max_iter: int = 100):
    """Mean imputation, standard scaling and multinomial logistic regression."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler
    return _fitted(train, features, [
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True,
                       withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label_code",
                           family="multinomial", maxIter=max_iter, regParam=0.001,
                           elasticNetParam=0.0, standardization=False)])


def fit_boosted_trees(train: DataFrame, features: list[str], rounds: int = 20, depth: int = 3,
                      rate: float = 0.3):
    """Mean imputation and boosted trees: one ensemble for each outcome against
    the other two, of which the surest decides.

    The ensembles are fitted one after the other, since each keeps its own copy of
    all training rows in memory.
    """
    from pyspark.ml.classification import GBTClassifier, OneVsRest
    trees = GBTClassifier(featuresCol="raw_features", labelCol="label_code", maxIter=rounds,
                          maxDepth=depth, stepSize=rate, seed=SPLIT_SEED)
    return _fitted(train, features, [OneVsRest(
        classifier=trees, featuresCol="raw_features", labelCol="label_code", parallelism=1)])


def predict_outcomes(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    names = F.element_at(F.array(*map(F.lit, CLASSES)), F.col("prediction").cast("int") + 1)
    return scored.select("match_id", "label", names.alias("prediction"))


def outcome_probabilities(model, rows: DataFrame) -> DataFrame:
    """``rows`` with ``home_win``, ``draw`` and ``away_win``, which sum to 1."""
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(rows).withColumn("__p", vector_to_array("probability"))
    of = lambda outcome: F.col("__p")[CLASSES.index(outcome)]
    return scored.select(*rows.columns, of("win").alias("home_win"), of("draw").alias("draw"),
                         of("loss").alias("away_win"))
