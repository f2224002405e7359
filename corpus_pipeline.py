"""From raw documents to training tokens, stage by stage.

Each stage takes all that the one before kept, and its result is stored before the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, jaccard, mixing, secrets, toxicity
from touchline.llm.tables import documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likely toxic go."""
    return toxicity.without_toxic(spark, docs, sf_dir)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return jaccard.one_of_each_group(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Live-looking credentials are blanked out of the texts."""
    return secrets.without_live_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Forms, languages and sources come to their target shares; a scarce source's documents repeat."""
    return mixing.mixed(docs, epoch="_epoch").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts become token ids, with the digest of the text that these decode to."""
    coded = docs.withColumn("_coded", bpe.encode_and_check(F.col("text"), bpe.default_vocabulary()))
    return (coded.withColumns({"token_ids": F.col("_coded.token_ids"), "decoded_sha256": F.col("_coded.decoded_sha256")})
            .drop("text", "_coded"))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", blank_secrets),
    ("mixing sources to target weights", mix),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
