"""Approximate statistics against exact brute force; graph queries against direct solutions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.plans import analytics as plans
from cabflow.sources.trips import load_trip_tables


def _pairs(spark, data_dir):
    t = load_trip_tables(spark, data_dir).where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
    return [(r[0], r[1], r[2]) for r in t.groupBy("PULocationID", "DOLocationID").count().collect()]


def test_fare_quantiles_within_rank_error(spark, mid_dir):
    got = {r["PULocationID"]: r for r in plans.approx_zone_fare_quantiles(spark, mid_dir).collect()}
    t = load_trip_tables(spark, mid_dir).where("PULocationID IS NOT NULL AND fare_amount IS NOT NULL")
    fares = t.groupBy("PULocationID").agg(F.sort_array(F.collect_list("fare_amount")).alias("f")).collect()
    assert len(fares) == len(got)
    for r in fares:
        vals = r["f"]
        g = got[r["PULocationID"]]
        assert g["trips"] == len(vals)
        n = len(vals)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = g[name]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n or abs(lo - target) <= 0.01 * n + 1
        assert g["p50"] <= g["p90"] <= g["p99"]


def test_distinct_dropoffs_within_five_percent(spark, mid_dir):
    got = plans.approx_distinct_dropoffs(spark, mid_dir)
    t = load_trip_tables(spark, mid_dir).withColumn("month", F.trunc(F.to_date("tpep_pickup_datetime"), "month"))
    exact = t.groupBy("PULocationID", "month").agg(F.countDistinct("DOLocationID").alias("exact"))
    joined = got.join(exact, got["PULocationID"].eqNullSafe(exact["PULocationID"]) & got["month"].eqNullSafe(exact["month"]))
    rows = joined.select("dropoff_zones", "exact").collect()
    assert len(rows) == exact.count() == got.count()
    for est, ex in rows:
        assert abs(est - ex) <= round(0.05 * ex)


def test_top_pairs_are_the_heaviest(spark, mid_dir):
    got = plans.approx_top_od_pairs(spark, mid_dir).collect()
    pairs = _pairs(spark, mid_dir)
    n = load_trip_tables(spark, mid_dir).count()
    counts = sorted((c for _, _, c in pairs), reverse=True)
    kth = counts[19]
    truth = {(a, b): c for a, b, c in pairs}
    assert len(got) == 20
    for r in got:
        assert abs(r["trips_estimate"] - truth[(r[0], r[1])]) <= 0.001 * n
        assert truth[(r[0], r[1])] >= kth - 0.002 * n
    listed = {(r[0], r[1]) for r in got}
    for p, c in truth.items():
        if c > kth + 0.002 * n:
            assert p in listed


def test_pagerank_matches_dense_solution(spark, small_dir):
    got = {r[0]: r[1] for r in plans.zone_flow_rank(spark, small_dir).collect()}
    pairs = _pairs(spark, small_dir)
    ids = sorted({a for a, _, _ in pairs} | {b for _, b, _ in pairs})
    idx = {z: i for i, z in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, c in pairs:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, 0, r).sum()
        nr = 0.15 / n + 0.85 * ((w / np.where(out > 0, out, 1)[:, None]).T @ r + spread / n)
        if np.abs(nr - r).sum() < 1e-13:
            r = nr
            break
        r = nr
    assert set(got) == set(ids)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for z in ids:
        assert math.isclose(got[z], r[idx[z]], rel_tol=1e-6, abs_tol=1e-9)


def test_components_match_union_find(spark, mid_dir):
    got = {r[0]: (r[1], r[2]) for r in plans.zone_flow_components(spark, mid_dir).collect()}
    pairs = _pairs(spark, mid_dir)
    n_rows = load_trip_tables(spark, mid_dir).count()
    ids = sorted({a for a, _, _ in pairs} | {b for _, b, _ in pairs})
    und = {}
    for a, b, c in pairs:
        if a != b:
            k = (min(a, b), max(a, b))
            und[k] = und.get(k, 0) + c
    parent = {z: z for z in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), c in und.items():
        if c >= 0.0005 * n_rows:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {z: find(z) for z in ids}
    sizes = {}
    for z in ids:
        sizes[comp[z]] = sizes.get(comp[z], 0) + 1
    assert got == {z: (min(y for y in ids if comp[y] == comp[z]), sizes[comp[z]]) for z in ids}


def test_top_pairs_match_expected_sql(spark, mid_dir):
    from cabflow.plans.expected import expected_sql
    from tests.oracle import assert_same_rows, duck

    assert_same_rows(plans.approx_top_od_pairs(spark, mid_dir), duck(mid_dir, expected_sql("approx_top_od_pairs")))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_components_match_expected_sql(spark, request, which):
    from cabflow.plans.expected import expected_sql
    from tests.oracle import assert_same_rows, duck

    d = request.getfixturevalue(which)
    assert_same_rows(plans.zone_flow_components(spark, d), duck(d, expected_sql("zone_flow_components")))
