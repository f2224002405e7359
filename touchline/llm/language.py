"""Language of a text, from Bloom filters that answer for all languages at once.

The filter has one bit mask for each slot, with one bit for each language.  A piece of four
bytes sets its languages' bits in HASHES slots; the masks of these slots, taken together with
AND, name every language that uses the piece.  A text's pieces are counted for each language,
less what the filter reports by chance, and the language with most pieces wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import bound_batches, documents, stored
from touchline.llm.text_arrays import mix, slices, sums_by_row

#: A language uses a piece that makes up at least one in so many of its pieces: it has this many at most.
RAREST = 20_000
#: Languages with most text that are told apart, at most.
MOST_LANGUAGES = 256
SLOTS = 1 << 18
HASHES = 3

_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True
_SPACED = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)


def pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each four bytes in a row of lower-case text as one number, and the first of each text.

    What is no letter counts as a space, and pieces with two spaces are left out.
    """
    spaced = _SPACED[data]
    if len(spaced) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
    piece = spaced[:-3] | spaced[1:-2] << np.uint32(8) | spaced[2:-1] << np.uint32(16) | spaced[3:] << np.uint32(24)
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    good = letters[4:] - letters[:-4] >= 3
    for back in (1, 2, 3):  # a piece ends within its text
        good[np.clip(bounds[1:-1] - back, 0, len(good) - 1)] = False
    return piece[good], np.concatenate([[0], np.cumsum(good)])[np.minimum(bounds, len(good))]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of lower-case text with a space around each."""
    for batch in batches:
        low = pc.utf8_lower(pc.fill_null(batch.column("text").cast(pa.large_string()), ""))
        space, nothing = (pa.scalar(s, pa.large_string()) for s in (" ", ""))
        yield from slices([batch.set_column(batch.schema.get_field_index("text"), "text", pc.binary_join_element_wise(space, low, space, nothing))])


def _slots(piece: np.ndarray) -> list[np.ndarray]:
    whole = mix(piece.astype(np.uint64) + np.uint64(1))
    return [(whole >> np.uint64(20 * k) & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(HASHES)]


@dataclass
class LanguageFilter:
    """``masks[slot, k]`` holds the bits of languages 64 * k and on; languages with more text come first."""

    languages: list[str]
    masks: np.ndarray

    def __post_init__(self):
        """Work out how often each language answers to a piece that it never saw."""
        bits = np.unpackbits(self.masks.view(np.uint8), axis=1, bitorder="little")
        self.chance = bits.mean(0)[:len(self.languages)] ** HASHES

    def counts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Pieces of each text (row) that each language (column) uses, less those expected by chance."""
        piece, first = pieces(data, bounds)
        slots, size = _slots(piece), np.diff(first)
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        for k, masks in enumerate(self.masks.T):
            held = masks[slots[0]]
            for more in slots[1:]:
                held &= masks[more]
            for bit in range(min(64, len(self.languages) - 64 * k)):
                chance = self.chance[64 * k + bit]
                found = sums_by_row((held >> np.uint64(bit) & np.uint64(1)).astype(np.int64), first)
                out[:, 64 * k + bit] = np.maximum(found - chance * size, 0) / max(1 - chance, 1e-9)
        return out


def train(docs: DataFrame) -> LanguageFilter:
    """Build the filter from rows with ``text`` and ``lang``; rows without either take no part.

    Every row counts.  Pieces are summed in Spark, and the driver gets one mask for each
    slot, however large the corpus is.
    """
    bound_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in _texts(batches):
            piece, first = pieces(data, bounds)
            lang = rows.column("lang").dictionary_encode()
            number = np.repeat(lang.indices.to_numpy().astype(np.uint64), np.diff(first))
            both, n = np.unique(number << np.uint64(32) | piece, return_counts=True)
            yield pa.record_batch({"lang": lang.dictionary.take(pa.array(both >> np.uint64(32))),
                                   "piece": (both & np.uint64(0xFFFFFFFF)).astype(np.int64), "n": n})

    counted = stored(docs.select("text", "lang").where("text is not null and lang is not null")
                     .mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")), "language-pieces")
    most = counted.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").limit(MOST_LANGUAGES).collect()
    masks = np.zeros((SLOTS, max(1, -(-len(most) // 64))), np.uint64)
    if not most:
        return LanguageFilter([], masks)
    numbers = docs.sparkSession.createDataFrame([(r.lang, k // 64, 1 << k % 64 if k % 64 < 63 else -1 << 63, r.total) for k, r in enumerate(most)],
                                                "lang string, word int, bit long, total long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.concatenate(_slots(batch.column("piece").to_numpy()))
            yield pa.record_batch({"slot": slots, "word": np.tile(batch.column("word").to_numpy(), HASHES),
                                   "bit": np.tile(batch.column("bit").to_numpy(), HASHES)})

    used = counted.join(F.broadcast(numbers), "lang").where(F.col("n") * RAREST >= F.col("total")).select("piece", "word", "bit")
    rows = used.mapInArrow(place, "slot long, word int, bit long").groupBy("slot", "word").agg(F.bit_or("bit").alias("bits")).toArrow()
    masks[rows.column("slot").to_numpy(), rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return LanguageFilter([r.lang for r in most], masks)


def language(text: Column, model: LanguageFilter) -> Column:
    """A struct of ``lang_pred`` and ``score``.

    The score is the winner's part of the pieces that it and the next language use.  A null text
    or one without any letter is ``und`` with score 0, as is every text if no language was
    learned.  A text without a known piece gets the language with most text, with score 0.
    """
    @F.arrow_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, "und"], object)
        for texts in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, data, bounds in _texts([pa.record_batch({"text": texts})]):
                counts = np.pad(model.counts(data, bounds), ((0, 0), (0, 1)))
                two = np.sort(counts, 1)[:, -2:] if model.languages else np.zeros((len(counts), 2))
                best.append(counts.argmax(1))
                score.append(two[:, 1] / np.maximum(two.sum(1), 1e-9))
            yield pa.StructArray.from_arrays([pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))], ["lang_pred", "score"])

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(text)).otherwise(unknown)


def held_out(doc_id: Column) -> Column:
    """A third of all ids, never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a third of them is held out to measure the model."""
    docs = documents(spark, data_dir)
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language(F.col("text"), model).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.lang_pred", "found.score")
