"""Word matching of team names against a comparison of all pairs.

The names are invented for the test.
"""

from __future__ import annotations

import random

from touchline.operators import names


def test_word_matches_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = ["town", "north", "vale", "oak", "mere", "old", "port", "hill", "lea", "moor", "wick", "ford"]
    make = lambda: "Town " + " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 3, 4, 14])))
    feed, teams = {make() for _ in range(150)} | {"Nowhere"}, {make() for _ in range(150)}
    want = {}
    for name in feed:
        shared = {t: len(set(name.lower().split()) & set(t.lower().split())) for t in teams}
        best = max(shared.values())
        if best:
            tied = [t for t, n in shared.items() if n == best]
            want[name] = (min(tied), best, len(tied))
    got = names.token_matches(spark.createDataFrame([(n,) for n in feed], "feed_name string"),
                              spark.createDataFrame([(n,) for n in teams], "team_name string"))
    assert {r.feed_name: (r.resolved_name, r.overlap, r.ties) for r in got.collect()} == want
