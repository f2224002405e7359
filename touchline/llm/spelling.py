"""Spelling variants: each word of a corpus with the more frequent word one letter away.

Two words one edit apart have letter multisets that differ in two letters at most.
Seen as binary vectors, one place for each letter and repetition, they lie within a
Hamming distance of two.  So the alphabet is dealt into PARTS classes, and a word signs
with the letters of every choice of PARTS - 2 classes: two differing letters spoil two
classes at most, hence one signature is equal.  Signatures also hold the half of
the word that an edit leaves alone, which keeps rearranged letters apart.  Words meet
where signatures are equal, and the edit is then verified.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import documents, stored

#: Classes that letters are dealt into.
PARTS = 4
#: One in so many words of a document loses a letter, so that every corpus holds known misspellings.
MISSPELT = 97
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A word is a variant of one that is at least so many times as frequent.
DOMINANCE = 2

_CAPITALS = "".join(map(chr, range(65, 91)))
_LETTERS = [*range(97, 123), *range(0xC0, 0x100)]


def vocabulary(docs: DataFrame, misspelt: int = MISSPELT) -> DataFrame:
    """word and n of all words with LEAST_LENGTH letters and LEAST_COUNT occurrences.

    Words are runs of Latin letters (A to Z in either case, and U+00C0 to U+00FF), of
    which only A to Z are lower-cased.  In every document, one in ``misspelt`` distinct
    words, chosen by a checksum of id and word, loses one letter.  Null and empty
    texts hold no words; a null id counts as empty text.  Equal rows count as often
    as they come.
    """
    # Where all is ASCII, lower-casing everything is the same and much faster.
    text = (F.when(F.octet_length("text") == F.length("text"), F.lower("text"))
            .otherwise(F.translate("text", _CAPITALS, _CAPITALS.lower())))
    runs = (docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
                        F.explode(F.regexp_extract_all(text, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("run"))
            .where(F.length("run") >= LEAST_LENGTH)
            .withColumn("check", F.crc32(F.concat("id", F.lit(":"), "run").cast("binary"))))
    at = (F.col("check") % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    word = F.when(F.col("check") % misspelt == 0, shorter).otherwise(F.col("run"))
    return (runs.select(word.alias("word")).where(F.length("word") >= LEAST_LENGTH)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))


def letter_classes(word: Column) -> Column:
    """A hash of a word's letters in each of the PARTS classes, whatever their order."""
    ordered = F.array_join(F.array_sort(F.split(word, "")), "")
    return F.array(*[F.xxhash64(F.translate(ordered, "".join(chr(c) for c in _LETTERS if c % PARTS != part), "")) for part in range(PARTS)])


def signatures(word: Column, classes: Column, shorter: int) -> Column:
    """Hashes that a word shares with any word one edit away.

    ``shorter`` is 0 to meet words of at least the same length, and 1 to meet those
    that lack one letter.
    """
    size = F.length(word) - shorter
    half = F.floor(size / 2).cast("int")
    ends = [F.xxhash64(F.substring(word, F.lit(1), half), size), F.xxhash64(size, F.substring(word, F.length(word) - half + 1, half))]
    return F.array(*[F.xxhash64(F.lit(number), end, *[classes[k] for k in chosen])
                     for number, chosen in enumerate(combinations(range(PARTS), PARTS - 2)) for end in ends])


def near_words(words: DataFrame) -> DataFrame:
    """Each two words (a, b) with exactly one inserted, deleted or replaced letter between them, once, with n_a and n_b.

    ``words`` has word, n and the word's letter ``classes``.
    """
    signed = lambda shorter: words.select("word", "n", F.explode(signatures(F.col("word"), F.col("classes"), shorter)).alias("signature"))
    first = signed(0).select("signature", F.col("word").alias("a"), F.col("n").alias("n_a"))
    second = (signed(0).withColumn("longer", F.lit(False)).union(signed(1).withColumn("longer", F.lit(True)))
              .select("signature", "longer", F.col("word").alias("b"), F.col("n").alias("n_b")))
    one_edit = F.levenshtein("a", "b", 1) == 1
    return (first.join(second, (first["signature"] == second["signature"]) & (F.col("longer") | (F.col("a") < F.col("b"))) & one_edit)
            .select("a", "b", "n_a", "n_b").distinct())


def roots(forms: DataFrame) -> DataFrame:
    """word and ``root``, the last word reached from it, for each row of forms (word, form).

    A form is always more frequent than its word, so no chain comes back to its start.  Every
    round doubles the steps taken.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "spelling-roots")
        reached = step.select("word", "root")
        if step.where("moved").isEmpty():
            return reached


def spelling_groups(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n for each row of words (word, n).

    ``form`` is the most frequent near word (ties: first in code-point order) if it is at
    least DOMINANCE times as frequent, else null; ``root`` is where following forms ends.
    Words must be distinct and not null.  An empty table gives an empty one.
    """
    words = stored(words.select("word", "n", letter_classes(F.col("word")).alias("classes")), "vocabulary")
    pairs = near_words(words)
    both = (pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))).alias("pair")).select("pair.*"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    most = -F.col("best.order")
    judged = stored(words.join(best, "word", "left").withColumn("leads", F.coalesce(most >= DOMINANCE * F.col("n"), F.lit(False))).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("leads"), F.col("best.near")).alias("form"), F.when(F.col("leads"), most).alias("form_n")), "spelling-forms")
    return (judged.join(roots(judged.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the words of all documents by spelling."""
    return spelling_groups(vocabulary(documents(spark, data_dir)))
