"""Approximate quartiles: actual values within 1% of n of the exact rank."""

from __future__ import annotations

import bisect
import os

import pytest

from dockflow import jobs


def _rank_ok(sorted_values, value, p) -> bool:
    n = len(sorted_values)
    lo, hi = bisect.bisect_left(sorted_values, value), bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = p * n
    return any(abs(r - target) <= 0.01 * n for r in (lo, hi - 1)) or lo <= target <= hi


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_fences_are_close_actual_values(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    rows = jobs.conform_trip_rows(spark, tables).select("ledger", "trip_duration_seconds").collect()
    by_ledger: dict[str, list[int]] = {}
    for r in rows:
        if r.trip_duration_seconds is not None:
            by_ledger.setdefault(r.ledger, []).append(r.trip_duration_seconds)
    for f in jobs.approx_duration_fences(spark, tables).collect():
        values = sorted(by_ledger.get(f.ledger, []))
        if not values:
            assert f.q1 is None and f.upper_fence is None
            continue
        assert _rank_ok(values, f.q1, 0.25) and _rank_ok(values, f.q3, 0.75)
        assert f.iqr == f.q3 - f.q1 and f.upper_fence == f.q3 + 1.5 * f.iqr


def test_approx_profile_is_consistent(spark, sf001):
    rows = jobs.conform_trip_rows(spark, sf001).select("trip_duration_seconds").collect()
    values = sorted(r[0] / 3600.0 for r in rows if r[0] is not None)
    p = jobs.approx_duration_profile(spark, sf001).first()
    assert p.n == len(values)
    for q, share in ((p.q1, 0.25), (p.median, 0.5), (p.q3, 0.75)):
        assert _rank_ok(values, q, share)
    lo, hi = p.q1 - 1.5 * p.iqr, p.q3 + 1.5 * p.iqr
    assert p.lower_whisker == min(v for v in values if v >= lo)
    assert p.upper_whisker == max(v for v in values if v <= hi)
    assert p.low_outliers == sum(v < lo for v in values) and p.high_outliers == sum(v > hi for v in values)
