"""Secrets in a corpus, told apart by how widely each value is copied.

A value that many independent owners hold is an example from some manual.  Any other
looks live, also where copies of one document carry it to several owners.  Everything is built from SQL functions: matches
and the pieces of text between them give positions in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import components
from touchline.llm.tables import documents, small_side, stored

#: A value held by more independent owners than this is a widely copied example.
MOST_OWNERS = 9
#: Texts that agree in one of so many groups of sampled word triples are near copies.
SAMPLE_GROUPS = 8
GROUP_SAMPLES = 4

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
LONG_HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
#: Long runs of mixed letters and digits that no keyword announces: they count only if they are no widely copied example.
BARE_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}"
KINDS = ("assign", "access", "hex", "bare")

SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _spans(text: Column, kind: int, pattern: str, group: int = 0) -> Column:
    """All matches with their places: before match i lie i matches and i + 1 pieces."""
    whole, value, between = (F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                             F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.split(text, pattern, -1))
    placed = F.aggregate(
        F.arrays_zip(whole.alias("whole"), value.alias("value"), between.alias("before")),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found")),
        lambda state, m: F.when(m["whole"].isNull(), state).otherwise(F.struct(
            (state["at"] + F.length(m["before"]) + F.length(m["whole"])).alias("at"),
            F.concat(state["found"], F.array(F.struct(
                (state["at"] + F.length(m["before"])).alias("start"), F.lit(kind).alias("kind"),
                (state["at"] + F.length(m["before"]) + F.length(m["whole"])).alias("end"),
                m["value"].alias("value"))).cast(SPAN)).alias("found"))),
        lambda state: state["found"])
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(SPAN))


def candidate_spans(text: Column) -> tuple[Column, Column]:
    """Certain spans (keyword, access key, long hex) and bare tokens that overlap none of them."""
    certain = F.concat(F.filter(_spans(text, 0, ASSIGNMENT, 2), lambda s: F.length(s["value"]) >= 8),
                       _spans(text, 1, ACCESS_KEY), _spans(text, 2, LONG_HEX))
    bare = F.filter(_spans(text, 3, BARE_TOKEN), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]"))
    return certain, bare


def _mixed_with(seed: int) -> Callable[[Column], Column]:
    return lambda triple: triple.bitwiseXOR(F.xxhash64(F.lit(seed)))


def _samples(triples: Column) -> Column:
    """Hashes of groups of sampled triples: near copies share one, other texts hardly ever."""
    least = [F.array_min(F.transform(triples, _mixed_with(k))) for k in range(SAMPLE_GROUPS * GROUP_SAMPLES)]
    return F.array(*[F.xxhash64(F.lit(k), *least[k::SAMPLE_GROUPS]) for k in range(SAMPLE_GROUPS)])


def secret_spans(docs: DataFrame, owner: str = "source", repository: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """For every row with a candidate: doc_id, text_hash, and ``spans`` with owner and repository counts.

    Copies and near copies of a text count as one owner, the first by name.  Equal
    values are counted over all rows before anything is joined to them, so a value
    that a third of all rows hold costs one row for each group of copies.  Spans are sorted by start, then kind.  A bare token is
    kept only if at most MOST_OWNERS owners hold it.  ``live`` says the same of
    every span.  A null owner counts as one owner; null and empty texts hold
    nothing.  Equal rows (id and text) give one row.
    """
    certain, bare = candidate_spans(F.col("text"))
    key = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in repository]
    found = (docs.where("text is not null").select("doc_id", "text", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.concat_ws("/", *key).alias("repository"))
             .select("doc_id", "text", "owner", "repository", certain.alias("certain"), bare.alias("bare")))
    free = F.filter("bare", lambda b: ~F.exists("certain", lambda c: (c["start"] < b["end"]) & (b["start"] < c["end"])))
    words = F.col("words")
    triples = F.transform(F.arrays_zip(words, F.slice(words, 2, F.size(words)), F.slice(words, 3, F.size(words))), lambda t: F.xxhash64(t))
    holders = stored(found.select("doc_id", "text", "owner", "repository", F.concat("certain", free).alias("spans")).where(F.size("spans") > 0)
                     .select("doc_id", F.xxhash64("text").alias("text_hash"), "owner", "repository", "spans", F.split(F.lower("text"), r"\s+").alias("words"))
                     .withColumn("triples", triples).withColumn("samples", _samples(F.col("triples"))).drop("words", "triples"), "secrets")
    copies = components(holders.select(F.col("text_hash").alias("a"), F.explode("samples").alias("b")).distinct())
    spans = holders.select("doc_id", "text_hash", "owner", "repository", F.explode("spans").alias("span")).withColumn("value_hash", F.sha2("span.value", 256))
    held = (spans.groupBy("value_hash", "text_hash").agg(F.min(F.struct("owner", "repository")).alias("first"))
            .join(copies, F.col("text_hash") == F.col("key")).groupBy("value_hash", "component").agg(F.min("first").alias("first"))
            .select("value_hash", "first.*").distinct().groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = spans.join(held, "value_hash").where((F.col("span.kind") < 3) | (F.col("owners") <= MOST_OWNERS))
    return judged.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct(
        "span.start", "span.kind", "span.end", "owners", "repositories", (F.col("owners") <= MOST_OWNERS).alias("live")))).alias("spans"))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def secret_report(spans_of: DataFrame, docs: DataFrame) -> DataFrame:
    """One row for each document with the counts and places of its spans."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,kind:int,end:int,owners:bigint,repositories:bigint,live:boolean>>"))
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind)
    return (rows.join(spans_of, (rows.doc_id.eqNullSafe(spans_of.doc_id)) & (rows.text_hash == spans_of.text_hash), "left")
            .select(rows.doc_id, spans.alias("spans")).select(
        "doc_id", *[of_kind(k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"), count(lambda s: s["live"]).alias("n_live")))


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document and report where they are and how many look live.

    An empty table gives an empty result.
    """
    docs = documents(spark, data_dir)
    return secret_report(secret_spans(docs), docs)


def without_live_secrets(docs: DataFrame) -> DataFrame:
    """The documents with live-looking secrets blanked out; widely copied examples stay.

    All columns and rows stay as they came.
    """
    live = stored(secret_spans(docs).select("doc_id", "text_hash", F.filter("spans", lambda s: s["live"]).alias("live"))
                  .where(F.size("live") > 0), "live-secrets")
    live = small_side(live, 300).withColumnsRenamed({c: f"_secret_{c}" for c in live.columns})
    state = F.aggregate(
        "_secret_live", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.when(s["start"] < a["at"], F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))).otherwise(F.struct(
            s["end"].alias("at"), F.concat(a["out"], F.substr("text", a["at"] + 1, s["start"] - a["at"]), F.lit("[secret]")).alias("out"))))
    clean = F.concat(state["out"], F.substr("text", state["at"] + 1))
    return (docs.join(live, docs["doc_id"].eqNullSafe(live["_secret_doc_id"]) & (F.xxhash64(docs["text"]) == live["_secret_text_hash"]), "left")
            .withColumn("text", F.when(F.col("_secret_live").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns))
