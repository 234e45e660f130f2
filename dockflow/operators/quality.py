"""The duration quality gate and the statistics behind it.

Each ledger file gets its own upper fence, Tukey style: q3 + k * (q3 - q1) of
the file's durations.  A conformed row is clean when its duration lies between
the hard floor and its ledger's fence, both inclusive.  Quartiles are exact by
default (Spark's ``percentile`` keeps one counter per distinct value, which
suits integer seconds); approximate variants use ``percentile_approx`` for
inputs with very many distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLOOR_SECONDS = 60
FENCE_K = 1.5
WHISKER_K = 1.5
APPROX_ACCURACY = 10_000
QUARANTINE_REASON = "ERR_DURATION_OUT_OF_BOUNDS"


def _fence_columns(q1, q3, k: float):
    iqr = q3 - q1
    return [q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"), (q3 + F.lit(k) * iqr).alias("upper_fence")]


def trip_duration_fences(conformed: DataFrame, k: float = FENCE_K) -> DataFrame:
    """Per ledger: exact interpolated quartiles of duration, the IQR and the upper fence.

    Quartiles sit at position p * (n - 1) of the ledger's sorted non-NULL
    durations, interpolated linearly.  The aggregation is partial (map side),
    so a very large ledger does not land whole in one task.
    """
    quartiles = conformed.groupBy("ledger").agg(
        F.percentile(F.col("trip_duration_seconds").cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias("q")
    )
    return quartiles.select("ledger", *_fence_columns(F.col("q")[0], F.col("q")[1], k))


def approx_duration_fences(conformed: DataFrame, k: float = FENCE_K, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`trip_duration_fences` with quartiles from mergeable quantile sketches.

    Each quartile is an actual duration whose rank is within n / accuracy of
    the exact rank.
    """
    quartiles = conformed.groupBy("ledger").agg(
        F.percentile_approx("trip_duration_seconds", [0.25, 0.75], accuracy).alias("q")
    )
    q = F.col("q")
    return quartiles.select("ledger", *_fence_columns(q[0].cast("double"), q[1].cast("double"), k))


def duration_gate(conformed: DataFrame, fences: DataFrame, floor: int = FLOOR_SECONDS,
                  broadcast_fences: bool = True) -> DataFrame:
    """Every conformed row with its ledger's fence and ``is_clean``.

    ``is_clean`` is ``floor <= duration <= upper_fence``; a NULL duration or
    fence gives false, never NULL, so clean and rejected rows partition the
    input.  The fences hold one row per ledger file and are broadcast when the
    caller has checked the number of files.
    """
    side = fences.select(F.col("ledger").alias("_fence_ledger"), "upper_fence")
    side = F.broadcast(side) if broadcast_fences else side
    duration = F.col("trip_duration_seconds")
    in_bounds = (duration >= F.lit(floor)) & (duration.cast("double") <= F.col("upper_fence"))
    # A null-safe key adds no not-NULL filter under the fence branch, so both
    # branches keep one shared shuffle of the ledger lines.
    joined = conformed.join(side, conformed["ledger"].eqNullSafe(F.col("_fence_ledger")), "left")
    return joined.drop("_fence_ledger").withColumn("is_clean", F.coalesce(in_bounds, F.lit(False)))


def duration_gate_view(gated: DataFrame) -> DataFrame:
    """The gate's reported columns."""
    return gated.select("ledger", "line_no", "trip_id", "trip_duration_seconds", "upper_fence", "is_clean")


def _profile_limits(stats: DataFrame, k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return stats.select(
        "n", "q1", "median", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_limit"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_limit"),
    )


def _profile_from_histogram(hist: DataFrame, limits: DataFrame) -> DataFrame:
    """Whiskers and outlier counts from a (value, cnt) histogram and one-row limits."""
    v, c = F.col("value"), F.col("cnt")
    joined = hist.crossJoin(F.broadcast(limits))
    tails = joined.agg(
        F.min(F.when(v >= F.col("lower_limit"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("upper_limit"), v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(v < F.col("lower_limit"), c)), F.lit(0)).cast("bigint").alias("low_outliers"),
        F.coalesce(F.sum(F.when(v > F.col("upper_limit"), c)), F.lit(0)).cast("bigint").alias("high_outliers"),
    )
    return limits.crossJoin(tails).select(
        "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "low_outliers", "high_outliers"
    )


def duration_histogram(conformed: DataFrame) -> DataFrame:
    """(value in hours, cnt) over non-NULL durations; small, one row per distinct duration."""
    return (conformed.where(F.col("trip_duration_seconds").isNotNull())
            .groupBy("trip_duration_seconds").agg(F.count(F.lit(1)).alias("cnt"))
            .select((F.col("trip_duration_seconds") / F.lit(3600.0)).alias("value"), "cnt"))


def duration_profile(conformed: DataFrame, whisker: float = WHISKER_K) -> DataFrame:
    """Box-plot statistics of duration in hours: exact quartiles, whiskers, outlier counts.

    Works on the histogram of distinct durations, so both passes after the
    first aggregation touch only one row per distinct value.
    """
    hist = duration_histogram(conformed)
    stats = hist.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt")).alias("q"),
    ).select("n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    return _profile_from_histogram(hist, _profile_limits(stats, whisker))


def approx_duration_profile(conformed: DataFrame, whisker: float = WHISKER_K,
                            accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`duration_profile` with quartiles from a mergeable quantile sketch.

    ``n``, whiskers and outlier counts are exact for the returned quartiles.
    """
    values = (conformed.where(F.col("trip_duration_seconds").isNotNull())
              .select((F.col("trip_duration_seconds") / F.lit(3600.0)).alias("value")))
    stats = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select("n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    return _profile_from_histogram(values.withColumn("cnt", F.lit(1)), _profile_limits(stats, whisker))


def _conformed_sql():
    from dockflow.operators.conform import CONFORMED_ROWS_SQL
    return CONFORMED_ROWS_SQL


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
TRIP_DURATION_FENCES_SQL = f"""
WITH c AS ({_conformed_sql()}),
q AS (
    SELECT ledger,
           quantile_cont(CAST(trip_duration_seconds AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(trip_duration_seconds AS DOUBLE), 0.75) AS q3
    FROM c GROUP BY ledger
)
SELECT ledger, q1, q3, q3 - q1 AS iqr, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
"""

DURATION_GATE_SQL = f"""
WITH c AS ({_conformed_sql()}),
f AS ({TRIP_DURATION_FENCES_SQL})
SELECT c.ledger, c.line_no, c.trip_id, c.trip_duration_seconds, f.upper_fence,
       COALESCE(c.trip_duration_seconds >= 60 AND c.trip_duration_seconds <= f.upper_fence, false) AS is_clean
FROM c LEFT JOIN f ON c.ledger = f.ledger
"""

DURATION_PROFILE_SQL = f"""
WITH v AS (SELECT trip_duration_seconds / 3600.0 AS value FROM ({_conformed_sql()}) c
           WHERE trip_duration_seconds IS NOT NULL),
s AS (SELECT count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v),
l AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s)
SELECT n, q1, median, q3, iqr,
       (SELECT min(value) FROM v WHERE value >= lo) AS lower_whisker,
       (SELECT max(value) FROM v WHERE value <= hi) AS upper_whisker,
       (SELECT count(*) FROM v WHERE value < lo) AS low_outliers,
       (SELECT count(*) FROM v WHERE value > hi) AS high_outliers
FROM l
"""
