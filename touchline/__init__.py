"""touchline: football analytics as Spark DataFrame jobs.

The library turns raw football feeds (match history, team snapshots, player
files, standings responses, fixtures and the feed's run log) into current
results, league tables, match features, outcome forecasts, season
projections and player market reports.  Every operator is a function from
DataFrames to a DataFrame, written with Spark SQL built-ins so that Catalyst
can prune, push down and plan it for a cluster.

Layout:

* ``sources``   - table readers with declared schemas, the standings JSON
  flattener, writers and the ingestion log.
* ``functions`` - Column-level expressions (outcomes, name tokens, ages,
  probability formulas).
* ``operators`` - DataFrame-level operators grouped by domain.
* ``plans``     - complete jobs taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs for live standings.
"""

__all__ = ["config", "session"]
