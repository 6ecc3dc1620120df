"""hoopframe: turn stored basketball statistics pages into analysis-ready Spark tables.

The library resolves player names to profile URLs, matches them to stored page
fetches, extracts game-log and splits tables from the HTML as one distributed
pass, infers column types, cleans rows and derives per-game features such as
rest days and encoded opponents.  Every operator is a plain function over
DataFrames; the ``plans`` package wires them into jobs over whole tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "workspace"]
