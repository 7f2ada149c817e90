"""Queries without an exact SQL statement: checked against brute force or a quality bar."""

from __future__ import annotations

import bisect
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuenca.jobs import aviation as aj
from cuenca.jobs import ecommerce as ej
from cuenca.plans import aviation as av
from tests.conftest import duck


def test_approx_passenger_quantiles_rank_bound(spark, odd_dir):
    got = {r["aerolinea"]: r for r in aj.approx_passenger_quantiles(spark, odd_dir).collect()}
    named = av.named_airlines(aj.flights(spark, odd_dir)).select("aerolinea", "pasajeros").collect()
    groups = {}
    for r in named:
        groups.setdefault(r["aerolinea"], []).append(r["pasajeros"])
    assert set(got) == set(groups)
    for name, values in groups.items():
        values.sort()
        n = len(values)
        assert got[name]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[name][col]]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_approx_distinct_visitors_within_five_percent(spark, odd_dir):
    got = ej.approx_distinct_visitors(spark, odd_dir).collect()
    result = duck(odd_dir).execute(
        "SELECT country, COUNT(DISTINCT fullVisitorId), COUNT(*) FROM web_hits GROUP BY 1"
    ).fetchall()
    exact = {country: (distinct, rows) for country, distinct, rows in result}
    assert {r["country"] for r in got} == set(exact)
    for r in got:
        distinct, rows = exact[r["country"]]
        assert r["rows"] == rows
        assert abs(r["visitors"] - distinct) <= 0.05 * distinct


def test_hub_rank_against_linear_solve(spark, small_dir):
    routes = av.route_traffic(aj.flights(spark, small_dir)).collect()
    got = {r["airport"]: r["rank"] for r in aj.airport_hub_rank(spark, small_dir).collect()}
    nodes = sorted({r["salida"] for r in routes} | {r["arribo"] for r in routes})
    assert sorted(got) == nodes
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in routes:
        w[ix[r["salida"]], ix[r["arribo"]]] += r["movements"]
    m = np.zeros((n, n))
    for u in range(n):
        m[:, u] = w[u] / w[u].sum() if w[u].sum() > 0 else 1.0 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert max(abs(got[k] - exact[ix[k]]) for k in nodes) < 1e-10


def _auc(labels, scores):
    """Area under the ROC curve: chance a positive outscores a negative (ties count half)."""
    pos = [s for s, y in zip(scores, labels) if y]
    neg = sorted(s for s, y in zip(scores, labels) if not y)
    wins = 0.0
    for s in pos:
        lo = bisect.bisect_left(neg, s)
        hi = bisect.bisect_right(neg, s)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_purchase_propensity_quality(spark, request, which):
    data_dir = request.getfixturevalue(which)
    scored = ej.purchase_propensity(spark, data_dir)
    rows = scored.collect()
    assert rows and all(r["visitId"] % 2 == 1 for r in rows)
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    labels = [bool(r["label"]) for r in rows]
    assert sum(labels) >= 20 and len(labels) - sum(labels) >= 20
    auc = _auc(labels, [r["probability"] for r in rows])
    assert auc >= 0.75
    visits = ej.hits(spark, data_dir).where(F.col("visitId").isNotNull() & (F.col("visitId") % 2 == 1))
    assert scored.count() == visits.select("fullVisitorId", "visitId").distinct().count()
