"""dockflow: inventory-flow analytics for docked bike-share networks, on Spark.

The package turns landed trip ledgers, station-feed snapshots and climate pulls
into a star schema (trips, stations, hourly weather, forecasts), computes
station-hour net flow, detects truck rebalancing moves, prices hourly deficits,
trains a boosted-tree flow model and scores what-if scenarios.

Layout:
  functions/  column-level helpers (text parsing, clock hours, calendar, joins)
  sources/    readers for landed inputs and stored tables
  operators/  DataFrame -> DataFrame building blocks
  plans/      multi-step jobs that write: warehouse loads, exports, refreshes
  streaming/  Structured Streaming variants of the load and the hourly delta
  jobs        one function per named query, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
