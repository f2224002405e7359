"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's probability is logistic in its telling words, less what a sentence
without any would get: plain text adds nothing, however long it is.  A document is
toxic if any of its sentences is (noisy-or), so labels of whole documents train the
sentence model, which then also says which sentences offend.  A document scores as
its worst passage does, since hints that lie far apart are chance in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import bound_batches, documents, stored
from touchline.llm.text_arrays import SLICE_BYTES, byte_spans, row_of, slices, words

#: Labelled documents that the model is fitted on, at most; all others are only scored.
TRAINING_DOCUMENTS = 6_000
WORD_BINS = 1 << 18
#: Choices for the log-odds that the weights of a sentence add to; their own probability is taken out again.
BASE_LOG_ODDS = (-4.0, -3.0, -2.0, -1.0)
#: Share of documents labelled toxic for no reason that their words show: fitting expects it, scores leave it out.
UNEXPLAINED = 0.01
#: Choices for the number of sentences in a row whose hints count together.
PASSAGE_SENTENCES = (1, 4, 16, 64)
#: Parts of the training documents that are left out in turn to make both choices.
FOLDS = 3
#: Words also count by their first bytes, so that inflected forms share a weight.
STEM_BYTES = 4

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?\n"]] = True


@dataclass
class SentenceModel:
    """Weight of each bin of words and stems (0 for all but telling ones, never less), with
    the base log-odds that they add to and the length of a passage in sentences."""

    weights: np.ndarray
    base: float = BASE_LOG_ODDS[0]
    passage: int = PASSAGE_SENTENCES[0]

    def sentence_scores(self, bins: np.ndarray, first_word: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(self.weights[bins].sum(1), dtype=np.float64)])
        found = total[first_word[1:]] - total[first_word[:-1]]
        return -np.expm1(np.logaddexp(0, self.base) - np.logaddexp(0, self.base + found))


def sentences(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bins of each word and its stem, the first word of each sentence, the first sentence of each row, and where words start."""
    starts, ends, first = words(data, bounds, _LETTER)
    spans = byte_spans(data, lower=True)
    bins = np.stack([spans.hashes(starts, ends), ~spans.hashes(starts, np.minimum(starts + STEM_BYTES, ends))], 1)
    bins = (bins % np.uint64(WORD_BINS)).astype(np.int64)
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])[starts]
    new = np.ones(len(starts), bool)
    new[1:] = stops[1:] != stops[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    opens = np.flatnonzero(new)
    return bins, np.append(opens, len(starts)), np.searchsorted(opens, first), starts


def noisy_or(scores: np.ndarray, first_sentence: np.ndarray) -> np.ndarray:
    """Probability for each row that one of its sentences counts; 0 without sentences."""
    clean = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(scores, 1 - 1e-12)))])
    return np.clip(1 - np.exp(clean[first_sentence[1:]] - clean[first_sentence[:-1]]), 0, 1)


def worst_passage(scores: np.ndarray, first_sentence: np.ndarray, length: int, place: np.ndarray | None = None) -> np.ndarray:
    """The largest noisy-or of ``length`` sentences in a row, for each row; 0 without sentences.

    ``place`` numbers each row's sentences where some that score 0 are left out.
    """
    clean = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(scores, 1 - 1e-12)))])
    if place is None:
        ends = np.minimum(np.arange(len(scores)) + length, first_sentence[1:][row_of(first_sentence)])
    else:
        at = (row_of(first_sentence).astype(np.int64) << 32) + place
        ends = np.searchsorted(at, at + length)
    worst, some = np.zeros(len(first_sentence) - 1), np.diff(first_sentence) > 0
    if some.any():
        worst[some] = np.maximum.reduceat(1 - np.exp(clean[ends] - clean[:-1]), first_sentence[:-1][some])
    return np.clip(worst, 0, 1)


def telling_bins(held_by: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Bins that lie in more toxic documents than chance gives to any bin (Chernoff bound)."""
    part = np.clip(toxic / np.maximum(held_by, 1), 1e-12, 1 - 1e-12)
    surprise = held_by * (part * np.log(part / share) + (1 - part) * np.log((1 - part) / (1 - share)))
    return (part > share) & (surprise > np.log(max(1, np.count_nonzero(held_by))))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents, and how many toxic ones, hold each bin; the last bin stands for any document."""
    for rows, data, bounds in slices(batches):
        bins, first_word, first_sentence, _ = sentences(data, bounds)
        toxic = rows.column("toxic").to_numpy()
        row = np.repeat(np.arange(rows.num_rows), np.diff(first_word[first_sentence]))
        held = np.unique(np.append((row[:, None] * (WORD_BINS + 1) + bins).ravel(), np.arange(1, rows.num_rows + 1) * (WORD_BINS + 1) - 1))
        bins, place = np.unique(held % (WORD_BINS + 1), return_inverse=True)
        yield pa.record_batch({"bin": bins, "held": np.bincount(place), "toxic": np.bincount(place, toxic[held // (WORD_BINS + 1)]).astype(np.int64)})


def _telling_words(batches: Iterator[pa.RecordBatch], telling: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The telling words of each document, how many each sentence with any has, and the places of these sentences."""
    for rows, data, bounds in slices(batches):
        bins, first_word, first_sentence, _ = sentences(data, bounds)
        bins[~telling[bins]] = WORD_BINS
        keep = (bins < WORD_BINS).any(1)
        before = np.concatenate([[0], np.cumsum(keep)])[first_word]
        sizes, bins = np.diff(before), bins[keep].astype(np.int32)
        yield pa.record_batch({
            "doc_id": rows.column("doc_id"), "toxic": rows.column("toxic"),
            "bins": pa.array([bins[before[a]:before[b]].tobytes() for a, b in zip(first_sentence[:-1], first_sentence[1:])], pa.binary()),
            "sizes": pa.array([sizes[a:b][sizes[a:b] > 0].tobytes() for a, b in zip(first_sentence[:-1], first_sentence[1:])], pa.binary()),
            "places": pa.array([np.flatnonzero(sizes[a:b]).tobytes() for a, b in zip(first_sentence[:-1], first_sentence[1:])], pa.binary())})


def fit(bins: np.ndarray, first_word: np.ndarray, first_sentence: np.ndarray, labels: np.ndarray, learned: np.ndarray,
        base: float, rounds: int = 300, rate: float = 0.3, shrink: float = 1e-4) -> SentenceModel:
    """Fit word weights to the labels of the ``learned`` documents by gradient steps on the noisy-or likelihood.

    ``bins`` holds the telling words of all documents; words without a stem (or the
    other way round) that tells have WORD_BINS in its place.
    """
    row = row_of(first_sentence)
    bins, used = np.unique(bins, return_inverse=True)
    used, silent = used.reshape(-1, 2), bins == WORD_BINS
    sentence = row_of(first_word)
    weights, seen = np.zeros(len(bins)), np.full(len(bins), 1e-8)
    balance = learned / max(1, learned.sum())
    for _ in range(rounds):
        p = SentenceModel(weights, base).sentence_scores(used, first_word)
        whole = 1 - (1 - UNEXPLAINED) * (1 - noisy_or(p, first_sentence))
        # d log-likelihood / d log-odds of a sentence
        step = (np.where(labels == 1, (1 - whole) / whole, -1) * balance)[row] * (1 - (1 - p) / (1 + np.exp(base)))
        slope = sum(np.bincount(used[:, k], step[sentence], len(bins)) for k in (0, 1)) - shrink * weights
        slope[silent] = 0
        seen = 0.9 * seen + 0.1 * slope**2
        weights = np.maximum(weights + rate * slope / (np.sqrt(seen) + 1e-5), 0)
    full = np.zeros(WORD_BINS + 1)
    full[bins] = weights
    return SentenceModel(full, base)


def fit_best(bins: np.ndarray, first_word: np.ndarray, first_sentence: np.ndarray, labels: np.ndarray,
             place: np.ndarray, fold: np.ndarray) -> SentenceModel:
    """Fit with the base log-odds and passage length that predict each fold best from the others.

    Only the given documents and labels have a say.  Of all choices within one standard error
    of the best, one with the shortest passage is taken: in long passages, hints add up by chance.
    """
    losses = np.zeros((len(BASE_LOG_ODDS), len(PASSAGE_SENTENCES), len(labels)))
    for i, base in enumerate(BASE_LOG_ODDS):
        for left_out in np.unique(fold):
            asked = fold == left_out
            scores = fit(bins, first_word, first_sentence, labels, ~asked, base).sentence_scores(bins, first_word)
            for j, length in enumerate(PASSAGE_SENTENCES):
                p = np.clip(worst_passage(scores, first_sentence, length, place)[asked], UNEXPLAINED, 1 - UNEXPLAINED)
                losses[i, j, asked] = -np.log(np.where(labels[asked] == 1, p, 1 - p))
    total = losses.sum(2)
    worse = losses - losses[np.unravel_index(np.argmin(total), total.shape)]
    close = worse.sum(2) <= worse.std(2) * np.sqrt(len(labels))
    j = int(np.argmax(close.any(0)))
    i = int(np.argmin(np.where(close[:, j], total[:, j], np.inf)))
    model = fit(bins, first_word, first_sentence, labels, np.ones(len(labels), bool), BASE_LOG_ODDS[i])
    return replace(model, weights=model.weights[:WORD_BINS], passage=PASSAGE_SENTENCES[j])


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Fit on the whole texts of at most ``limit`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1); null ids, labels and texts take no part.  An id
    labelled both ways counts as toxic, and one with several texts has the first by
    code points.  Only telling words leave Spark's tasks.  Labels of one kind alone
    teach nothing: every text then scores 0.
    """
    bound_batches(docs.sparkSession)
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
                  .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").cast("long").alias("toxic")), "toxicity-training")
    counts = (rows.mapInArrow(_word_counts, "bin long, held long, toxic long").groupBy("bin")
              .agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic")).toArrow())
    held, toxic = np.zeros(WORD_BINS + 1), np.zeros(WORD_BINS + 1)
    held[counts.column("bin")], toxic[counts.column("bin")] = counts.column("held"), counts.column("toxic")
    if not 0 < toxic[WORD_BINS] < held[WORD_BINS]:
        return SentenceModel(np.zeros(WORD_BINS))
    telling = telling_bins(held[:WORD_BINS], toxic[:WORD_BINS], toxic[WORD_BINS] / held[WORD_BINS])
    found = (rows.mapInArrow(lambda b: _telling_words(b, telling), "doc_id long, toxic long, bins binary, sizes binary, places binary")
             .orderBy("doc_id").toArrow())
    sizes = [np.frombuffer(x, np.int64) for x in found.column("sizes").to_pylist()]
    starts = lambda counts: np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    bins = found.column("bins").to_pylist()
    # Copies of a text share a fold, so that none is predicted from another.
    return fit_best(np.frombuffer(b"".join(bins), np.int32).reshape(-1, 2), starts(np.concatenate(sizes)),
                    starts([len(x) for x in sizes]), found.column("toxic").to_numpy(),
                    np.frombuffer(b"".join(found.column("places").to_pylist()), np.int64), np.array([crc32(b) % FOLDS for b in bins]))


def _score(text: Column, model: SentenceModel, offending: bool) -> Column:
    model = replace(model, weights=model.weights.astype(np.float32))
    spans_type = pa.list_(pa.struct([("first_byte", pa.int32()), ("score", pa.float64())]))

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores, places = [pa.array([], pa.float64())], [pa.array([], spans_type)]
            for _, data, bounds in slices([pa.record_batch({"text": texts})], limit=SLICE_BYTES):
                bins, first_word, first_sentence, starts = sentences(data, bounds)
                p = model.sentence_scores(bins, first_word)
                scores.append(pa.array(worst_passage(p, first_sentence, model.passage)))
                if offending:
                    bad = np.flatnonzero(p >= 0.5)
                    place = starts[first_word[bad]] - bounds[row_of(first_sentence)[bad]]
                    spans = pa.StructArray.from_arrays([pa.array(place.astype(np.int32)), pa.array(p[bad])], ["first_byte", "score"])
                    places.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(bad, first_sentence).astype(np.int32)), spans))
            score = pa.concat_arrays(scores)
            yield pa.StructArray.from_arrays([score, pa.concat_arrays(places)], ["score", "offending"]) if offending else score
    # The type hints tell Spark that the function takes and gives iterators of arrays.
    return F.arrow_udf(scored, "score double, offending array<struct<first_byte: int, score: double>>" if offending else "double")(text)


def toxicity(text: Column, model: SentenceModel) -> Column:
    """A struct of the document's ``score`` and its ``offending`` sentences.

    Each offending sentence (probability of at least 0.5) is given by its first
    byte in the text and its score.  Null and empty texts score 0.
    """
    return _score(text, model, True)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def trained_on(spark: SparkSession, data_dir: str, docs: DataFrame) -> SentenceModel:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    return train(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the labels is held out to measure the model.

    An empty table gives an empty result.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = toxicity(F.col("text"), trained_on(spark, data_dir, docs)).alias("found")
    return docs.select("doc_id", found).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), F.col("found.offending").alias("offending"))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score under 0.5, with their columns as they came."""
    return docs.where(_score(F.col("text"), trained_on(spark, data_dir, docs), False) < 0.5)
