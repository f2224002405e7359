"""Quality filtering by weak supervision.

Rules look at simple counts of a text and vote good, bad or nothing.  How often
each rule is right is estimated by expectation maximisation from the votes of the
whole corpus, without labels, and a document is kept if the probability that it
is good, given all votes, is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import documents, stored
from touchline.llm.text_arrays import Spans, byte_spans, mix, row_of, slices, sums_by_row, words

WINDOW_WORDS = 8
#: Documents less likely to be good than this are dropped.
LEAST_PROBABILITY = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_shouts")


def _marked(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in chars]] = True
    return table


_SYMBOLS, _SHOUTS = _marked("#*$%&|<>"), _marked("!?")
_UPPER = _marked("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _UPPER | _marked("abcdefghijklmnopqrstuvwxyz")
_LETTERS[192:] = True  # first bytes of other letters


def _repeated(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element, whether an equal one is in its row, and whether one comes before it."""
    keys = hashes + mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_other, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return any_other, earlier


def count_texts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of each text, by name."""
    starts, ends, first = words(data, bounds)
    row = row_of(first)
    values = byte_spans(data).hashes(starts, ends)
    in_words = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    windows = Spans(values).windows(WINDOW_WORDS)
    whole = np.flatnonzero(row[:len(windows)] == row[WINDOW_WORDS - 1:]) if len(windows) else np.zeros(0, int)
    again = whole[_repeated(windows[whole], row[whole])[0]]
    cover = np.bincount(again, minlength=len(row) + 1) - np.bincount(again + WINDOW_WORDS, minlength=len(row) + 1)[:len(row) + 1]

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    line_row = np.sort(np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, breaks, "right") - 1]))
    line_ends = np.append(line_starts[1:] - 1, len(data))
    last = np.append(line_row[1:] != line_row[:-1], True)
    line_ends[last] = bounds[line_row[last] + 1]
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_row = line_starts[full], line_ends[full], line_row[full]
    copies = _repeated(byte_spans(data).hashes(line_starts, line_ends), line_row)[1]

    rows = len(bounds) - 1
    marks = lambda table: sums_by_row(table[data], bounds)
    return {
        "n_words": np.diff(first), "word_chars": sums_by_row(in_words[ends] - in_words[starts], first),
        "n_symbols": marks(_SYMBOLS), "n_dup_lines": np.bincount(line_row[copies], minlength=rows),
        "n_repeat_words": sums_by_row(np.cumsum(cover)[:len(row)] > 0, first),
        "n_lines": np.bincount(line_row, minlength=rows), "n_upper": marks(_UPPER),
        "n_letters": marks(_LETTERS), "n_shouts": marks(_SHOUTS)}


def text_counts(text: Column) -> Column:
    """A struct of the counts of a text column."""
    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [count_texts(data, bounds) for _, data, bounds in slices([pa.record_batch({"text": texts})])]
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([f[name] for f in found] or [[]]).astype(np.int64)) for name in COUNTS], list(COUNTS))
    return counted(text)


def votes() -> list[Column]:
    """One column for each rule: 1 good, 0 bad, null if it abstains."""
    word = F.greatest(F.col("n_words"), F.lit(1))

    def rule(value: Column, good: Column, bad: Column) -> Column:
        return F.when(F.col("n_words") == 0, 0).when(bad, 0).when(good, 1)

    length, symbols, shouts = F.col("word_chars") / word, F.col("n_symbols") / word, F.col("n_shouts") / word
    lines = F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))
    repeats = F.col("n_repeat_words") / word
    upper = F.col("n_upper") / F.greatest(F.col("n_letters"), F.lit(1))
    return [rule(length, length.between(3, 10), (length < 2) | (length > 15)),
            rule(symbols, symbols <= 0.02, symbols > 0.1),
            rule(lines, lines <= 0.05, lines > 0.3),
            rule(repeats, repeats <= 0.1, repeats > 0.3),
            rule(upper, upper <= 0.15, upper > 0.4),
            rule(shouts, shouts <= 0.1, shouts > 0.3)]


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of a good document for each pattern of votes (columns: 0 bad, 1 good, 2 abstains).

    A rule's votes are taken as independent given the class.  The first guess is
    the majority of votes; one pseudo-document for each outcome keeps every
    probability above zero, and a rule's bad vote never speaks for a document.
    """
    patterns, counts = np.asarray(patterns, int), np.asarray(counts, float)
    if not len(patterns):
        return np.zeros(0)
    good = (1 + (patterns == 1).sum(1)) / (2 + (patterns < 2).sum(1))
    for _ in range(rounds):
        odds = np.log((good @ counts + 1) / ((1 - good) @ counts + 1))
        for k in range(patterns.shape[1]):
            seen = [np.bincount(patterns[:, k], counts * share, 3) + 1 for share in (good, 1 - good)]
            ratio = np.log(seen[0] / seen[0].sum()) - np.log(seen[1] / seen[1].sum())
            ratio[0], ratio[1] = min(ratio[0], 0), max(ratio[1], 0)
            odds = odds + ratio[patterns[:, k]]
        good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return good


def quality(docs: DataFrame) -> DataFrame:
    """Every row's id, counts and ``probability`` of being good, from the votes of all rows.

    ``docs`` has doc_id and text; a null or empty text has no words and every rule
    votes bad.  There are at most three outcomes for each rule, so the patterns
    that are counted and sent back are few whatever the size of the corpus.
    """
    pattern = reduce(lambda a, b: a * 3 + b, [F.coalesce(v, F.lit(2)) for v in votes()], F.lit(0))
    counts = stored(docs.select("doc_id", text_counts(F.col("text")).alias("c")).select("doc_id", "c.*")
                    .withColumn("pattern", pattern.cast("int")), "quality")
    seen = [tuple(r) for r in counts.groupBy("pattern").count().collect()]
    codes = np.array([p for p, _ in seen], int)
    digits = np.stack([codes // 3**k % 3 for k in range(len(votes()))], 1)
    good = estimate(digits, np.array([n for _, n in seen]))
    chances = {int(p): float(g) for p, g in zip(codes, good)}
    table = F.create_map(*[F.lit(x) for item in chances.items() for x in item]) if chances else F.lit(None).cast("map<int,double>")
    return counts.withColumn("probability", table[F.col("pattern")]).drop("pattern")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document; very short or repetitive texts fail at once.

    An empty table gives an empty result.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return quality(documents(spark, data_dir)).select(
        "doc_id", *COUNTS[:5], failed.alias("base_failed"),
        (~failed & (F.col("probability") >= LEAST_PROBABILITY)).alias("kept"), "probability")
