"""Column expressions for team-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings deleted from a lower-cased name before splitting it into words,
# in this order; they are club-type words that carry no identity.
NOISE_SUBSTRINGS = ["afc", "fc", "united", "city", "albion"]

# Club prefixes stripped from feed names, tested in this order.
CLUB_PREFIXES = ["AFC ", "FC ", "& Hove"]


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def name_tokens(name) -> Column:
    """Sorted distinct words of a name after removing the noise substrings."""
    s = F.lower(_c(name))
    for word in NOISE_SUBSTRINGS:
        s = F.replace(s, F.lit(word), F.lit(""))
    s = F.replace(s, F.lit("&"), F.lit(" "))
    words = F.split(s, r"(?U)\s+")
    words = F.filter(words, lambda w: w != "")
    return F.array_sort(F.array_distinct(words))


def strip_club_prefix(name) -> Column:
    """Remove each club prefix everywhere when the name starts with it."""
    s = _c(name)
    for prefix in CLUB_PREFIXES:
        s = F.when(s.startswith(prefix), F.replace(s, F.lit(prefix), F.lit(""))).otherwise(s)
    return s
