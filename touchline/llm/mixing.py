"""Mixing sources to target weights down a tree of domains, languages and sources.

A budget of tokens is shared top down by weight.  What a node cannot fill goes to
its siblings first, and only a whole branch that falls short leaves something to
the branches beside it.  Each leaf then reads its documents in a seeded order,
epoch after epoch, until its tokens are spent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.tables import documents, stored

LEVELS = ("domain", "lang", "source")
#: A document of so many characters is long-form.
LONG_FORM = 5_000
#: Target weights of the domains and languages; sources share equally.
DOMAIN_WEIGHTS = {"long": 0.4, "short": 0.6}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_WEIGHT = 0.05
MOST_EPOCHS = 3
SEED = 20240229


def share_budget(nodes: DataFrame, parent: list[str], budget: str = "budget") -> DataFrame:
    """Share each parent's budget among its children by ``weight``, none above its ``capacity``.

    The level at which unfilled children stand is the highest that any number of
    the fullest children leaves for the rest.
    """
    order = [F.col("capacity") / F.col("weight"), *[F.col(c) for c in nodes.columns if c in LEVELS]]
    before = Window.partitionBy(*parent).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.partitionBy(*parent).orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col(budget) - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (nodes.withColumn("_level", level).withColumn("_level", F.max("_level").over(Window.partitionBy(*parent)))
            .withColumn("share", F.least(F.col("capacity"), F.greatest(F.col("_level") * F.col("weight"), F.lit(0.0)))).drop("_level", budget))


def leaf_budgets(leaves: DataFrame, weights: dict[str, Column], budget: Column, epochs: int = MOST_EPOCHS) -> DataFrame:
    """Tokens to take from each leaf; ``leaves`` has the levels and ``tokens``, one row each."""
    levels = list(weights)
    shares = leaves.agg(budget.cast("double").alias("budget")).withColumn("_root", F.lit(0))
    above: list[str] = ["_root"]
    leaves = leaves.withColumn("_root", F.lit(0))
    for k, level in enumerate(levels):
        keys = ["_root", *levels[:k + 1]]
        nodes = leaves.groupBy(*keys).agg((F.sum("tokens") * epochs).cast("double").alias("capacity")).where("capacity > 0")
        shares = share_budget(nodes.withColumn("weight", weights[level]).join(shares, above), above).select(*keys, F.col("share").alias("budget"))
        above = keys
    return leaves.join(shares, above).select(*levels, "tokens", "budget")


def _order(epoch: Column) -> Column:
    return F.xxhash64(F.lit(SEED), epoch.cast("long"), "_id", "_text_hash")


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[str, Column], tokens: Column,
                budget: Column | None = None, epochs: int = MOST_EPOCHS, epoch: str = "epoch") -> DataFrame:
    """The chosen rows with their columns and ``epoch`` (from 1); a row may be chosen once an epoch.

    ``epoch`` names that column; an input column of the same name gives way to it.

    ``levels`` gives each row's place in the tree, from the root down; ``weights``
    gives each node's weight from those names.  ``budget`` is an aggregate of the
    leaves' tokens, by default all of them.  The last epoch of a leaf stops before
    the document that would exceed its tokens.  Rows without tokens go along with
    every whole epoch.  Null levels form nodes of their own.  Rows equal in id and
    text stand or fall together.  An empty table gives an empty one.
    """
    names = [f"_{name}" for name in levels]
    placed = docs.select("*", *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values())],
                         F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text_hash"))
    slim = stored(placed.select(*[F.col(n).alias(name) for n, name in zip(names, levels)], "_id", "_text_hash", tokens.cast("long").alias("tokens")), "mix-rows")
    keys = list(levels)
    leaves = stored(slim.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    shares = leaf_budgets(leaves, weights, F.sum("tokens") if budget is None else budget, epochs)
    plan = stored(shares.withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                  .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")), "mix-plan")

    # The place where the last epoch stops: first among slices of the order, then within one slice.
    rows = slim.join(plan.select(*keys, "whole", "rest"), keys).withColumn("order", _order(F.col("whole") + 1)).withColumn("slice", F.shiftright("order", 52))
    running = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy(*keys, "slice", "rest").agg(F.sum("tokens").alias("tokens"))
              .withColumn("before", F.coalesce(F.sum("tokens").over(running), F.lit(0)))
              .where("before <= rest and before + tokens > rest").select(*keys, "slice", "before"))
    within = Window.partitionBy(*keys).orderBy("order")
    stops = (rows.join(slices, [*keys, "slice"]).withColumn("sum", F.col("before") + F.sum("tokens").over(within))
             .where("sum > rest").groupBy(*keys).agg(F.min("order").alias("stop")))
    plan = stored(plan.join(stops, keys, "left").select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col("whole").alias("_whole"), F.col("stop").alias("_stop")), "mix-stops")

    extra = F.when(F.col("_stop").isNotNull() & (_order(F.col("_whole") + 1) < F.col("_stop")), 1).otherwise(0)
    times = (F.col("_whole") + extra).cast("int")
    return (placed.join(plan, names).withColumn("_times", times).where("_times > 0")
            .select(*[c for c in docs.columns if c != epoch], F.explode(F.sequence(F.lit(1), "_times")).alias(epoch)))


def _weight(column: str, targets: dict[str, float]) -> Column:
    return reduce(lambda rest, item: F.when(F.col(column) == item[0], item[1]).otherwise(rest), targets.items(), F.lit(OTHER_WEIGHT))


def mixed(docs: DataFrame, epoch: str = "epoch") -> DataFrame:
    """Documents mixed by form, language and source, with their ``epoch``; words stand for tokens."""
    form = F.when(F.length("text") >= LONG_FORM, "long").otherwise("short")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    return mix_sources(docs, {"domain": form, "lang": F.col("lang"), "source": F.col("source")},
                       {"domain": _weight("domain", DOMAIN_WEIGHTS), "lang": _weight("lang", LANGUAGE_WEIGHTS), "source": F.lit(1.0)}, words, epoch=epoch)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the mixture takes, in which epoch.

    An empty table gives an empty result.
    """
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    return mixed(docs).select("doc_id", "lang", "source", F.length("text").alias("n_chars"), "epoch")
