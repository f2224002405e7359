"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """key and ``component`` (the smallest key reachable) of every key in links (a, b).

    Every round takes the smallest label among neighbours and then that label's
    own label, so long chains take few rounds.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("key")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["key"]).groupBy(F.col("a").alias("key"))
                .agg(F.min("component").alias("near")))
        step = labels.join(near, "key").select("key", F.col("component").alias("before"), F.least("component", "near").alias("to"))
        jump = labels.select(F.col("key").alias("to"), F.col("component").alias("next"))
        after = stored(step.join(jump, "to").select("key", "before", F.least("to", "next").alias("component")), "labels")
        labels = after.select("key", "component")
        if after.where("component <> before").isEmpty():
            return labels
