"""Further questions over trips and the hourly delta.

* Where do rebalancing trucks take bikes from and bring them to?  A truck
  move is a trip starting away from where the bike last ended: the truck
  picked the bike up at the previous end station and dropped it at this
  start station.
* How much of station-hour demand (departures) is explained by the clock
  alone?  The share of variance between hour-of-day, weekday, and
  hour-by-weekday group means (eta squared), from per-group sums only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.clock import day_of_week, hour_of_day
from dockflow.operators.trajectories import previous_trip, rebalanced_flag


def truck_moves_by_station(trips: DataFrame) -> DataFrame:
    """Per station: bikes trucked in, trucked out and the net; stations without moves are absent."""
    seq = previous_trip(trips, carry=("end_station_id",))
    moves = seq.where(rebalanced_flag(F.col("start_station_id"), F.col("previous.end_station_id")) == 1)
    ends = moves.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("previous.end_station_id").alias("station_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )).alias("m")).select("m.*")
    counts = ends.groupBy("station_id").agg(F.sum("i").cast("bigint").alias("trucked_in"),
                                            F.sum("o").cast("bigint").alias("trucked_out"))
    return counts.withColumn("net_trucked", F.col("trucked_in") - F.col("trucked_out"))


def demand_variance_by_calendar(delta: DataFrame) -> DataFrame:
    """Share of the variance of departures per active station-hour explained by calendar groups.

    One row per grouping ('hour_of_day', 'day_of_week', 'hour_of_day x day_of_week'):
    rows, groups, total and between-group sums of squares, explained_share.
    """
    x = F.col("outbound_volume").cast("double")
    rows = delta.where(F.col("station_id").isNotNull() & F.col("demand_hour").isNotNull()).select(
        hour_of_day(F.col("demand_hour")).alias("h"), day_of_week(F.col("demand_hour")).alias("d"), x.alias("x"))
    cells = rows.groupBy("h", "d").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"),
                                        F.sum(F.col("x") * F.col("x")).alias("q")).persist()
    total = cells.agg(F.sum("n").alias("N"), F.sum("s").alias("S"), F.sum("q").alias("Q"))

    def explained(name: str, keys: list[str]) -> DataFrame:
        groups = cells.groupBy(*keys).agg(F.sum("n").alias("gn"), F.sum("s").alias("gs"))
        between = groups.agg(F.count(F.lit(1)).alias("groups"),
                             F.sum(F.col("gs") * F.col("gs") / F.col("gn")).alias("b"))
        joined = total.crossJoin(between)
        ss_total = F.col("Q") - F.col("S") * F.col("S") / F.col("N")
        ss_between = F.col("b") - F.col("S") * F.col("S") / F.col("N")
        return joined.select(
            F.lit(name).alias("grouping"), F.col("N").cast("bigint").alias("rows"),
            F.col("groups").cast("bigint").alias("groups"), ss_total.alias("ss_total"),
            ss_between.alias("ss_between"),
            F.when(ss_total > 0, ss_between / ss_total).alias("explained_share"))

    return reduce(DataFrame.unionByName, [
        explained("hour_of_day", ["h"]), explained("day_of_week", ["d"]),
        explained("hour_of_day x day_of_week", ["h", "d"])])


def _detail_sql():
    from dockflow.operators.trajectories import ASSET_TRAJECTORY_DETAIL_SQL
    return ASSET_TRAJECTORY_DETAIL_SQL


# Reference SQL (DuckDB dialect) over views ``trips`` and ``hourly_delta`` (the delta's rows), for tests.
TRUCK_MOVES_BY_STATION_SQL = f"""
WITH m AS (SELECT * FROM ({_detail_sql()}) d
           WHERE previous_end_station_id IS NOT NULL AND start_station_id IS NOT NULL
             AND start_station_id <> previous_end_station_id),
e AS (SELECT start_station_id AS station_id, 1 AS i, 0 AS o FROM m
      UNION ALL SELECT previous_end_station_id, 0, 1 FROM m)
SELECT station_id, CAST(sum(i) AS BIGINT) AS trucked_in, CAST(sum(o) AS BIGINT) AS trucked_out,
       CAST(sum(i) - sum(o) AS BIGINT) AS net_trucked
FROM e GROUP BY station_id
"""

DEMAND_VARIANCE_BY_CALENDAR_SQL = f"""
WITH r AS (SELECT CAST(hour(demand_hour) AS INTEGER) AS h, CAST(isodow(demand_hour) - 1 AS INTEGER) AS d,
                  CAST(outbound_volume AS DOUBLE) AS x
           FROM hourly_delta v WHERE station_id IS NOT NULL AND demand_hour IS NOT NULL),
t AS (SELECT count(*) AS n, sum(x) AS s, sum(x * x) AS q FROM r),
g AS (SELECT 'hour_of_day' AS grouping, count(*) AS k, sum(gs * gs / gn) AS b
      FROM (SELECT count(*) AS gn, sum(x) AS gs FROM r GROUP BY h)
      UNION ALL
      SELECT 'day_of_week', count(*), sum(gs * gs / gn) FROM (SELECT count(*) AS gn, sum(x) AS gs FROM r GROUP BY d)
      UNION ALL
      SELECT 'hour_of_day x day_of_week', count(*), sum(gs * gs / gn)
      FROM (SELECT count(*) AS gn, sum(x) AS gs FROM r GROUP BY h, d))
SELECT grouping, n AS rows, k AS groups, q - s * s / n AS ss_total, b - s * s / n AS ss_between,
       CASE WHEN q - s * s / n > 0 THEN (b - s * s / n) / (q - s * s / n) END AS explained_share
FROM t, g
"""
