"""Similarity join on word n-grams with token-combination prefixes.

Two sets that link can differ in few tokens only.  So if each set lists enough of
its tokens, rarest first, both lists share a signature: a rare token by itself, or
two frequent tokens of one class together.  A list goes on until rare tokens, and
frequent ones beyond the first of their class, outnumber the tokens that a linked
set may lack.  Sets that share a signature are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import components
from touchline.llm.tables import documents, small_side, stored
from touchline.llm.text_arrays import Spans, byte_spans, mix, row_of, slices, words

#: A token in more sets than this is frequent and only counts together with another.
RARE_SETS = 32
#: One in so many tokens is looked at to find sets that cannot link; a set goes on if those leave any doubt.
SIEVE = 4
#: Sizes of sets whose signatures are compared grow by this factor.
SIZE_STEP = 1.3
#: Columns of a set's bitmap.
BITS = [f"bits{k}" for k in range(8)]


def token_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each row, sorted within it, and the first of each row."""
    starts, ends, first = words(data, bounds)
    spans = Spans(byte_spans(data, lower=True).hashes(starts, ends))
    windows, row = spans.windows(size), row_of(first)
    whole = np.flatnonzero(row[:len(windows)] == row[size - 1:]) if len(windows) else np.zeros(0, int)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    hashes = np.concatenate([windows[whole], spans.hashes(first[short], first[short + 1])])
    row = np.concatenate([row[whole], short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.concatenate([[True], (np.diff(hashes) != 0) | (np.diff(row) != 0)])[:len(row)]
    return hashes[new], np.searchsorted(row[new], np.arange(len(bounds)))


def spare(size: int, percent: int) -> int:
    """Tokens of a set that a linked set may lack."""
    return size * (100 - percent) // 100


def signatures(size: int, counts: np.ndarray, tokens: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set; ``tokens`` are those that other sets hold too, with how many do."""
    found, lacking = [], spare(size, percent)
    needed = lacking + 1 - (size - len(tokens))
    if needed <= 0:
        return np.zeros(0, np.uint64)
    order = np.lexsort((tokens, counts))
    counts, tokens = counts[order], tokens[order]
    band, last = (int(np.log(s) / np.log(SIZE_STEP)) for s in (size, size * 100 // percent))
    while band <= last:
        classes = max(1, spare(int(np.ceil(SIZE_STEP**band)), percent))
        kind = np.where(counts <= RARE_SETS, np.arange(len(tokens)) + classes, (tokens % np.uint64(classes)).astype(np.int64))
        again = np.ones(len(tokens), bool)
        again[np.unique(kind, return_index=True)[1]] = False
        cover = np.cumsum(again | (counts <= RARE_SETS))
        end = int(np.searchsorted(cover, needed)) + 1
        seed = mix(np.array([band + 1], np.uint64))
        rare = counts[:end] <= RARE_SETS
        found.append(mix(tokens[:end][rare] + seed))
        often, of = tokens[:end][~rare], kind[:end][~rare]
        order = np.argsort(of, kind="stable")
        often, of = often[order], of[order]
        for step in range(1, int(np.bincount(of).max()) if len(of) else 0):
            pair = of[step:] == of[:-step]
            found.append(mix(often[:-step][pair] * np.uint64(3) + mix(often[step:][pair]) + seed))
        band += 1
    return np.unique(np.concatenate(found))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared in full."""
    left = sets.select(F.col("key").alias("a"), F.col("size").alias("a_size"), F.col("tokens").alias("a_tokens"))
    right = sets.select(F.col("key").alias("b"), F.col("size").alias("b_size"), F.col("tokens").alias("b_tokens"))
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= percent * (F.col("a_size") + F.col("b_size") - shared)).select("a", "b"))


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """Parity of the tokens that fall on each of 512 bits: two sets differ in as many tokens as bits, or more."""
    bits = np.bincount((mix(tokens) % np.uint64(64 * len(BITS))).astype(np.int64), minlength=64 * len(BITS)) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes, tokens that no other set holds, and bitmaps leave a link possible."""
    x, y = (lambda name: F.col(f"{a}.{name}")), (lambda name: F.col(f"{b}.{name}"))
    apart = reduce(lambda total, bit: total + F.bit_count(x(bit).bitwiseXOR(y(bit))), BITS, x("sole") + y("sole"))
    return (100 + percent) * apart <= (100 - percent) * (x("size") + y("size"))


def link_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, text_hash, n_shingles and component_id of every row.

    Rows link if their sets of lower-cased ``size``-word n-grams have a Jaccard
    similarity of at least ``percent``.  component_id is the smallest id that links
    reach.  Equal sets are one set throughout, so groups of copies cost one
    comparison.  In a group that shares a signature all are compared with one
    member first, and then only those that no link has joined yet.  Null and blank
    texts have no set and link with nothing.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches):
            tokens, first = token_sets(data, bounds, size)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens))])
            sieve = tokens % np.uint64(SIEVE) == 0
            offsets = np.concatenate([[0], np.cumsum(sieve)])[first].astype(np.int32)
            yield pa.record_batch({
                "doc_id": rows.column(0), "text_hash": rows.column(2), "size": np.diff(first),
                "key": mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64),
                "sample": pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[sieve].view(np.int64)))})

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = stored(docs.mapInArrow(collect, "doc_id long, text_hash long, size long, key long, sample array<long>"), "jaccard-rows")
    sole = (rows.select("key", F.explode("sample").alias("token")).groupBy("token").agg(F.min("key").alias("key"), F.max("key").alias("other"))
            .where("key = other").groupBy("key").agg(F.count("*").alias("sole")))
    keys = stored(rows.where("size > 0").groupBy("key").agg(F.min("doc_id").alias("least"), F.min("size").alias("size"),
                                                           F.min(F.struct("doc_id", "text_hash")).alias("of")), "jaccard-keys")
    open_keys = stored(keys.join(sole, "key", "left").where(F.coalesce("sole", F.lit(0)) <= F.floor(F.col("size") * (100 - percent) / 100))
                       .select("key", F.col("of.doc_id").alias("_id"), F.col("of.text_hash").alias("_hash")), "jaccard-open")

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches):
            tokens, first = token_sets(data, bounds, size)
            yield pa.record_batch({"key": rows.column(1), "size": np.diff(first),
                                   "tokens": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(tokens.view(np.int64)))})

    chosen = small_side(open_keys, 24)
    full = stored(docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_id"]) & (docs["text_hash"] == chosen["_hash"])).select("text", "key")
                  .mapInArrow(tokens_of, "key long, size long, tokens array<long>").dropDuplicates(["key"]), "jaccard-full")
    each = full.select("key", "size", F.explode("tokens").alias("token"))
    common = each.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    sets = stored(each.join(common, "token").groupBy("key", "size").agg(F.collect_list(F.struct("n", "token")).alias("t"))
                  .select("key", "size", F.col("t.n").alias("counts"), F.col("t.token").alias("tokens")), "jaccard-sets")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signatures(n.as_py(), c.values.to_numpy(), t.values.to_numpy().view(np.uint64), percent)
                     for n, c, t in zip(batch.column(1), batch.column(2), batch.column(3))]
            many = [len(f) for f in found]
            maps = np.stack([bitmap(t.values.to_numpy().view(np.uint64)) for t in batch.column(3)])
            sole = batch.column(1).to_numpy() - pc.list_value_length(batch.column(3)).to_numpy()
            columns = {"key": batch.column(0).to_numpy(), "size": batch.column(1).to_numpy(), "sole": sole, **dict(zip(BITS, maps.T))}
            yield pa.record_batch({"signature": np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64),
                                   **{name: np.repeat(values, many) for name, values in columns.items()}})

    member = ["key", "size", "sole", *BITS]
    signed = stored(sets.mapInArrow(sign, "signature long, " + ", ".join(f"{name} long" for name in member)), "jaccard-signatures")
    # The first to compare with is the member with the fewest tokens of its own: the likely origin of a group.
    hubs = stored(signed.groupBy("signature").agg(F.min(F.struct("sole", F.xxhash64("signature", "key").alias("order"), *member[:2], *BITS)).alias("hub"), F.count("*").alias("n"))
                  .where("n > 1").select("signature", "hub.*").select("signature", *member), "jaccard-hubs")
    first = (signed.alias("m").join(hubs.alias("h"), (F.col("m.signature") == F.col("h.signature")) & (F.col("m.key") != F.col("h.key")) & _may_link("m", "h", percent))
             .select(F.least("m.key", "h.key").alias("a"), F.greatest("m.key", "h.key").alias("b")).distinct())
    links = stored(_linked(first, sets, percent), "jaccard-links")

    joined = components(links)
    grouped = stored(signed.join(hubs.select("signature", F.col("key").alias("hub")), "signature")
                     .join(joined, "key", "left").withColumn("component", F.coalesce("component", "key"))
                     .join(joined.select(F.col("key").alias("hub"), F.col("component").alias("main")), "hub", "left")
                     .withColumn("main", F.coalesce("main", "hub")).select("signature", *member, "component", "main"), "jaccard-grouped")
    apart = grouped.where("component <> main")
    second = (grouped.alias("m").join(apart.alias("x"), (F.col("m.signature") == F.col("x.signature")) & (F.col("m.component") != F.col("x.component")) & _may_link("m", "x", percent))
              .select(F.least("m.key", "x.key").alias("a"), F.greatest("m.key", "x.key").alias("b")).distinct())
    more = stored(_linked(second, sets, percent), "jaccard-links")

    joined = components(links.union(more))
    named = keys.join(joined, "key", "left").withColumn("component", F.coalesce("component", "key"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(named.join(least, "component").select("key", "component_id"), "jaccard-components")
    return (rows.select("doc_id", "text_hash", "size", F.when(F.col("size") > 0, F.col("key")).alias("key")).join(named, "key", "left")
            .select("doc_id", "text_hash", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word n-grams agree to 85 percent.

    An empty table gives an empty result.
    """
    return link_groups(documents(spark, data_dir), 4, 85).drop("text_hash")


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group, with its columns as they came.

    Blank ones all stay, equal rows (id and text) once; one without an id stands
    for a group only if none has an id.
    """
    groups = link_groups(docs, size, percent)
    blank = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "text_hash"))
    keep = stored(groups.groupBy("component_id", blank.alias("blank")).agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
                  .select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash")), "jaccard-kept")
    keep = small_side(keep, 24)
    return (docs.withColumn("_text_hash", F.xxhash64("text"))
            .join(keep, F.col("doc_id").eqNullSafe(keep["_id"]) & (F.col("_text_hash") == keep["_hash"]), "left_semi")
            .dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns))
