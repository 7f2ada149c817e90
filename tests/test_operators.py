"""DataFrame operators on small rows built here, including NULLs and repeated keys."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cuenca.operators import profile
from cuenca.operators.aggregate import bottom_k, interpolated_percentiles, share_of_total, top_k, value_histogram
from cuenca.operators.clean import combine_extracts, exclude_placeholders, first_present, keep_between, sanitize_headers
from cuenca.operators.graph import connected_components, weighted_pagerank
from cuenca.operators.relate import canonicalize, has_at_most, lookup_roles


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_combine_extracts_aligns_by_name_and_keeps_repeats(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "id string, v string")
    b = spark.createDataFrame([("y", "2")], "v string, id string")
    assert rows(combine_extracts(a, b)) == [("1", "x"), ("1", "x"), ("2", "y")]
    c = spark.createDataFrame([("3",)], "id string")
    with pytest.raises(AnalysisException):
        combine_extracts(a, c).collect()


def test_sanitize_headers_and_first_present(spark):
    df = spark.createDataFrame([("1", "2", "3")], "` owner.id ` string, `rate daily` string, state string")
    clean = sanitize_headers(df)
    assert clean.columns == ["owner_id", "rate_daily", "state"]
    assert clean.select(first_present(clean, ["state_name", "state"], required=True, what="t")).first()[0] == "3"
    with pytest.raises(ValueError):
        first_present(clean, ["nope"], required=True, what="t")
    assert clean.select(first_present(clean, ["nope"], required=False, what="t")).first()[0] is None


def test_keep_between_includes_both_ends(spark):
    days = [dt.date(2021, 12, 1), dt.date(2022, 1, 31), dt.date(2021, 11, 30), dt.date(2022, 2, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert rows(keep_between(df, "d", dt.date(2021, 12, 1), dt.date(2022, 1, 31))) == [(days[0],), (days[1],)]
    wide = keep_between(df, "d", dt.date(1990, 1, 1), dt.date(2030, 1, 1))
    assert rows(wide) == sorted((d,) for d in days if d is not None)
    numbers = spark.createDataFrame([(v,) for v in (2009, 2010, 2015, 2016, None)], "y int")
    assert rows(keep_between(numbers, "y", 2010, 2015)) == [(2010,), (2015,)]


def test_exclude_placeholders(spark):
    df = spark.createDataFrame([(v,) for v in [" 0 ", "N/A", "NULL", " ", None, "n/a", "AIR"]], "v string")
    assert rows(exclude_placeholders(df, "v")) == [("AIR",), ("n/a",)]


def test_canonicalize_repeats_on_doubled_lookup_and_keeps_unmatched(spark):
    # Made-up listings and a lookup with a name present in two spellings.
    df = spark.createDataFrame([("new york",), ("TX",), (None,)], "s string")
    lookup = spark.createDataFrame([("New York",), ("new york",), ("Texas",), (None,)], "name string")
    assert sorted(canonicalize(df, lookup, "s", "name").collect(), key=str) == sorted(
        [("New York",), ("new york",), ("TX",), (None,)], key=str
    )


def test_lookup_roles_multiplies_at_both_ends(spark):
    # Made-up codes and towns; one code appears on two lookup rows.
    df = spark.createDataFrame([("aep", "AEP"), ("xxx", None)], "dep string, arr string")
    dim = spark.createDataFrame([(" AEP ", "Town A"), ("aep", "Town B")], "iata string, ref string")
    out = lookup_roles(df, dim, F.col("iata"), {"salida": "dep", "arribo": "arr"}, {"town": "ref"})
    assert out.count() == 5
    assert out.where(F.col("dep") == "xxx").select("town_salida", "town_arribo").first() == (None, None)


def test_has_at_most(spark):
    df = spark.range(10)
    assert has_at_most(df, 10) and not has_at_most(df, 9)


def test_top_and_bottom_k_break_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 1), (None, 5)], "k string, n long")
    assert [tuple(r) for r in top_k(df, "n", 2, ["k"]).collect()] == [("a", 5), ("b", 5)]
    assert [tuple(r) for r in bottom_k(df, "n", 2, ["k"]).collect()] == [("c", 1), ("a", 5)]


def test_aggregates_on_empty_input(spark):
    df = spark.createDataFrame([], "v int")
    assert df.agg(F.count(F.lit(1)), F.sum("v")).first() == (0, None)


def test_share_of_total(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1)], "k string, n long")
    assert rows(share_of_total(df, "n")) == [("a", 3, 0.75), ("b", 1, 0.25)]
    zero = spark.createDataFrame([("a", 0)], "k string, n long")
    assert share_of_total(zero, "n").first()["share"] is None


def test_percentiles_match_numpy(spark):
    rng = random.Random(7)
    data = [("g1", rng.randint(0, 50)) for _ in range(301)] + [("g2", v) for v in (4, 4, 4, 9)]
    df = spark.createDataFrame(data, "g string, v int")
    hist = value_histogram(df, ["g"], F.col("v"), "v")
    got = {r["g"]: (r["rows"], r["p0"], r["p1"]) for r in interpolated_percentiles(hist, ["g"], "v", [0.25, 0.75]).collect()}
    for g in ("g1", "g2"):
        vals = np.array([v for k, v in data if k == g])
        assert got[g][0] == len(vals)
        assert got[g][1] == pytest.approx(np.percentile(vals, 25))
        assert got[g][2] == pytest.approx(np.percentile(vals, 75))


def test_profiles_against_brute_force(spark):
    data = [("a", 1, None), ("a", 1, None), ("b", None, "x"), ("b", 3, "x"), (None, 3, "x")]
    df = spark.createDataFrame(data, "s string, n long, t string")
    assert profile.profile_shape(df).first() == (5, 3)
    nulls = {r["column_name"]: tuple(r)[1:] for r in profile.profile_nulls(df).collect()}
    assert nulls == {"s": (1, 0.2, False), "n": (1, 0.2, False), "t": (2, 0.4, False)}
    modes = {r["column_name"]: (r["mode_value"], r["mode_count"]) for r in profile.profile_modes(df).collect()}
    assert modes == {"s": ("a", 2), "n": ("1", 2), "t": ("x", 3)}
    assert profile.profile_duplicates(df).first() == (5, 4, 1)
    empty = spark.createDataFrame([], "s string")
    assert profile.profile_nulls(empty).first()[1:] == (0, None, False)
    assert profile.profile_modes(empty).first()[1:] == (None, 0)


def test_histogram_buckets(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 9, 10, 99, 100, 250, None]], "v long")
    got = dict(tuple(r) for r in profile.profile_histogram(df, "v", 0, 100, 10).collect())
    assert got == {0: 1, 1: 2, 2: 1, 10: 1, 11: 2}


def test_type_mismatch(spark):
    df = spark.createDataFrame([(v,) for v in ["0012345", " -7 ", "SKU1", "", None, "99999999999999999999"]], "v string")
    assert profile.profile_type_mismatch(df, "v").first() == (2, 3, 1)


def test_hashed_sample_is_reproducible_and_keeps_copies_together(spark):
    df = spark.createDataFrame([(str(i % 500),) for i in range(2000)], "k string")
    a = profile.hashed_sample(df, F.col("k"), 0.2)
    b = profile.hashed_sample(df, F.col("k"), 0.2)
    assert rows(a) == rows(b)
    counts = {r[0]: r[1] for r in a.groupBy("k").count().collect()}
    assert all(c == 4 for c in counts.values())
    assert 50 < len(counts) < 150


def test_connected_components_against_union_find(spark):
    rng = random.Random(3)
    edges = [(f"N{rng.randint(0, 60):02d}", f"N{rng.randint(0, 60):02d}") for _ in range(45)] + [("Z1", "Z1")]
    df = spark.createDataFrame(edges, "src string, dst string")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in list(parent):
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(df).collect()}
    assert got == expected


def test_weighted_pagerank_against_linear_solve(spark):
    edges = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("A", "C", 1), ("D", "A", 1), ("C", "E", 4), ("B", "B", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r["node"]: r["rank"] for r in weighted_pagerank(df).collect()}
    nodes = sorted(got)
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[ix[s], ix[t]] += x
    m = np.zeros((n, n))
    for u in range(n):
        m[:, u] = w[u] / w[u].sum() if w[u].sum() > 0 else 1.0 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    for node in nodes:
        assert got[node] == pytest.approx(exact[ix[node]], abs=1e-10)
    assert sum(got.values()) == pytest.approx(1.0)


def test_split_extracts_keeps_every_row_once(spark):
    from cuenca.plans.aviation import split_extracts

    df = spark.createDataFrame(
        [("informe_2021.csv", 1), ("informe_202206.csv", 2), ("informe_2021.csv", 1), ("otro.csv", 3), (None, 4)],
        "archivo string, v int",
    )
    parts = split_extracts(df)
    assert [p.count() for p in parts] == [2, 1, 2]
    combined = sorted(combine_extracts(*parts).collect(), key=str)
    assert combined == sorted(df.collect(), key=str)


def test_rental_state_columns(spark, caplog):
    from cuenca.plans.rentals import curate_rentals

    # Made-up listings and lookups exercising the header fallbacks.
    listing = (
        "fuel_type string, rating string, renter_trips_taken string, review_count string, city string, "
        "{state} string, owner_id string, rate_daily string, make string, model string, year string"
    )
    rows_in = [("HYBRID", "4.5", "3", "2", "Springfield", "ohio", "7", "95.0", "Make", "Model", "2015")]
    by_state = spark.createDataFrame(rows_in, listing.format(state="state"))
    lookup_label = spark.createDataFrame([("Ohio", "OH")], "label_en string, abbreviation string")
    out = curate_rentals(by_state, lookup_label).collect()
    assert [(r["state_name"], r["rating"], r["fuel_type"]) for r in out] == [("Ohio", 5, "hybrid")]
    no_state = by_state.drop("state")
    with pytest.raises(ValueError):
        curate_rentals(no_state, lookup_label)
    unnamed = spark.createDataFrame([("OH",)], "abbreviation string")
    with caplog.at_level("WARNING"):
        kept = curate_rentals(by_state, unnamed).collect()
    assert [r["state_name"] for r in kept] == ["ohio"]
    assert any("lookup will match nothing" in m for m in caplog.messages)


def test_connected_components_on_a_long_chain(spark):
    # A made-up chain of 120 nodes whose names are in scrambled order, plus a separate pair.
    rng = random.Random(11)
    names = [f"C{i:03d}" for i in range(120)]
    rng.shuffle(names)
    links = [(names[i], names[i + 1]) for i in range(len(names) - 1)] + [("X1", "X2")]
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(spark.createDataFrame(links, "src string, dst string")).collect()}
    assert all(got[n] == ("C000", 120) for n in names)
    assert got["X1"] == got["X2"] == ("X1", 2)
