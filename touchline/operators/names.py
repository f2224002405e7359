"""Matching feed team names to the names of the match history.

The feed spells names its own way.  Names are resolved as tables: every
distinct feed name is matched in one plan by alias, exact name, or the
candidate sharing most words, instead of one lookup per name.  The word
match is an equi-join on sets of words (no pairwise comparison of all names),
run only for names that neither an alias nor an exact name resolves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import names as N

#: Names of up to this many words are matched by subsets of their words.
SUBSET_WORDS = 8


def feed_names(fixtures: DataFrame) -> DataFrame:
    """Distinct names among fixtures.home_team and away_team, in one scan."""
    return (fixtures
            .select(F.explode(F.array("home_team", "away_team")).alias("feed_name"))
            .filter(F.col("feed_name").isNotNull())
            .distinct())


def alias_map(aliases: DataFrame) -> DataFrame:
    """feed_name -> history_name; the smallest target wins for a feed name
    that maps to several."""
    return (aliases.groupBy("feed_name")
            .agg(F.min("history_name").alias("history_name")))


def apply_aliases(names: DataFrame, aliases: DataFrame,
                  name_col: str = "feed_name") -> DataFrame:
    """Adds ``resolved_name`` (alias target or the name itself) and ``aliased``.

    The mapping is applied once; targets are not mapped again.
    """
    amap = alias_map(aliases).withColumnRenamed("feed_name", "__alias_from")
    joined = names.join(amap, names[name_col] == amap["__alias_from"], "left")
    return (joined
            .withColumn("aliased", F.col("__alias_from").isNotNull())
            .withColumn("resolved_name", F.coalesce("history_name", F.col(name_col)))
            .drop("__alias_from", "history_name"))


def alias_resolved_names(fixtures: DataFrame, aliases: DataFrame) -> DataFrame:
    return apply_aliases(feed_names(fixtures), aliases).select(
        "feed_name", "resolved_name", "aliased")


def club_prefix_stripped_names(fixtures: DataFrame, aliases: DataFrame) -> DataFrame:
    """History-style lookup names: the alias target, else the name without
    club prefixes."""
    names = apply_aliases(feed_names(fixtures), aliases)
    return names.select(
        "feed_name",
        F.when(F.col("aliased"), F.col("resolved_name"))
        .otherwise(N.strip_club_prefix("feed_name")).alias("lookup_name"))


def team_name_tokens(teams: DataFrame) -> DataFrame:
    names = teams.select("team_name").filter(F.col("team_name").isNotNull()).distinct()
    return names.select("team_name", N.name_tokens("team_name").alias("tokens"))


def candidate_names(teams: DataFrame) -> DataFrame:
    return teams.select("team_name").filter(F.col("team_name").isNotNull()).distinct()


def word_subsets(tokens: Column) -> Column:
    """All non-empty subsets of a word list, each in the list's order."""
    grown = F.aggregate(tokens, F.array(F.array().cast("array<string>")), lambda found, word: F.concat(
        found, F.transform(found, lambda subset: F.concat(subset, F.array(word)))))
    return F.filter(grown, lambda subset: F.size(subset) > 0)


def token_matches(names: DataFrame, candidates: DataFrame,
                  name_col: str = "feed_name") -> DataFrame:
    """Best candidate by shared words for each name.

    Each candidate is filed under every subset of its words, with the smallest
    name and the number of candidates per subset.  A name looks up its own
    subsets: at the largest size found, each candidate shares exactly one
    subset with it, so the smallest name and the summed count are exact, and a
    word that all names hold costs one row.  Subsets double with each word;
    where one side has more than SUBSET_WORDS, pairs are matched by single
    words.  Returns one row per name with at least one shared word: the
    candidate with most shared words (ties to the smallest name), the overlap
    and the tie count.
    """
    name_sets = names.select(name_col, N.name_tokens(name_col).alias("tokens"))
    nset = name_sets.select("tokens").distinct()
    cset = (candidates.groupBy(N.name_tokens("team_name").alias("ctokens"))
            .agg(F.min("team_name").alias("candidate"), F.count(F.lit(1)).alias("carriers")))
    short, cshort = F.size("tokens") <= SUBSET_WORDS, F.size("ctokens") <= SUBSET_WORDS

    filed = (cset.filter(cshort)
             .select(F.explode(word_subsets(F.col("ctokens"))).alias("subset"), "candidate", "carriers")
             .groupBy("subset").agg(F.min("candidate").alias("candidate"),
                                    F.sum("carriers").alias("carriers")))
    by_subset = (nset.filter(short)
                 .select("tokens", F.explode(word_subsets(F.col("tokens"))).alias("subset"))
                 .join(filed, "subset")
                 .select("tokens", F.size("subset").alias("overlap"), "candidate", "carriers"))

    def by_word(some_names: DataFrame, some_candidates: DataFrame) -> DataFrame:
        words = some_candidates.select("*", F.explode("ctokens").alias("word"))
        return (some_names.select("tokens", F.explode("tokens").alias("word")).join(words, "word")
                .groupBy("tokens", "ctokens", "candidate", "carriers")
                .agg(F.count(F.lit(1)).cast("int").alias("overlap"))
                .select("tokens", "overlap", "candidate", "carriers"))

    found = (by_subset.unionByName(by_word(nset.filter(~short), cset))
             .unionByName(by_word(nset.filter(short), cset.filter(~cshort))))
    best = (found.groupBy("tokens", "overlap")
            .agg(F.min("candidate").alias("resolved_name"), F.sum("carriers").cast("int").alias("ties"))
            .groupBy("tokens").agg(F.max(F.struct("overlap", "resolved_name", "ties")).alias("best")))
    return name_sets.join(best, "tokens").select(
        name_col, "best.resolved_name", "best.overlap", "best.ties")


def resolve_feed_team_names(fixtures: DataFrame, aliases: DataFrame,
                            teams: DataFrame) -> DataFrame:
    """Alias, then exact name, then most shared words; unmatched names omitted."""
    names = apply_aliases(feed_names(fixtures), aliases)
    cands = candidate_names(teams)
    exact = cands.select(F.col("team_name").alias("__exact"))
    tagged = names.join(exact, names.feed_name == exact.__exact, "left")
    direct = tagged.filter(F.col("aliased") | F.col("__exact").isNotNull())
    direct = direct.select(
        "feed_name",
        F.when(F.col("aliased"), F.col("resolved_name"))
        .otherwise(F.col("__exact")).alias("resolved_name"),
        F.when(F.col("aliased"), F.lit("alias")).otherwise(F.lit("exact")).alias("method"),
        F.lit(None).cast("int").alias("overlap"),
        F.lit(None).cast("int").alias("ties"))
    pending = tagged.filter(~F.col("aliased") & F.col("__exact").isNull()).select("feed_name")
    by_tokens = token_matches(pending, cands).select(
        "feed_name", "resolved_name", F.lit("tokens").alias("method"), "overlap", "ties")
    return direct.unionByName(by_tokens)


def unmatched_feed_names(fixtures: DataFrame, aliases: DataFrame,
                         teams: DataFrame) -> DataFrame:
    """Feed names whose lookup name is no team name, with prefix suggestions.

    Suggestions are team names whose lower-cased form starts with the first
    four characters of the lower-cased lookup name.  Each candidate emits
    its prefixes of length 0 to 4, so the match is an equi-join on the
    prefix instead of a comparison with every candidate.
    """
    lookups = club_prefix_stripped_names(fixtures, aliases)
    cands = candidate_names(teams)
    known = cands.select(F.col("team_name").alias("__known"))
    missing = (lookups.join(known, lookups.lookup_name == known.__known, "left_anti"))
    prefixes = cands.select(
        "team_name",
        F.explode(F.transform(F.sequence(F.lit(0), F.least(F.lit(4),
                                                           F.length(F.lower("team_name")))),
                              lambda k: F.substring(F.lower("team_name"), 1, k)))
        .alias("prefix")).distinct()
    keyed = missing.withColumn("prefix", F.substring(F.lower("lookup_name"), 1, 4))
    sugg = (keyed.join(prefixes, "prefix", "left")
            .groupBy("feed_name", "lookup_name")
            .agg(F.array_sort(F.collect_set("team_name")).alias("suggestions")))
    return sugg.select("feed_name", "lookup_name", "suggestions")
