"""Close names against comparing all pairs, and shortest ways against a plain search, on rows made up for the tests."""

from __future__ import annotations

import math
import random

from cuenca.operators.graph import shortest_distances
from cuenca.plans.names import close_names, misspelt_names
from cuenca.plans.network import alternative_hubs


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_names_equal_all_pairs(spark):
    rng = random.Random(5)
    names = {"", "A", "B", "AB", "BA", "ABC", "ÑANDÚ", "NANDU", "ÑAND", "X" * 300, "X" * 302, "X" * 303}
    for length in (1, 2, 3, 5, 8, 23, 24, 25, 26, 27, 28, 40, 61):
        for _ in range(6):
            name = "".join(rng.choices("ABÉ C", k=length))
            names.add(name)
            for _ in range(4):
                copy = list(name)
                for _ in range(rng.randrange(1, 4)):
                    at = rng.randrange(len(copy) + 1)
                    copy[at : at + rng.randrange(2)] = rng.choices("ABÉ€", k=rng.randrange(2))
                names.add("".join(copy))
    names = sorted(names)
    found = close_names(spark.createDataFrame([("k", n) for n in names] + [("other", names[3])], "kind string, name string"))
    expected = {(a, b): d for i, a in enumerate(names) for b in names[i + 1 :] if abs(len(a) - len(b)) <= 2 and (d := edits(a, b)) <= 2}
    rows = found.collect()
    assert len(rows) == len(expected) and {(r["name_a"], r["name_b"]): r["distance"] for r in rows} == expected


def test_spellings_of_one_name_make_no_pair(spark):
    rows = [("city", "Rosario"), ("city", " rosario"), ("city", "Rosaria"), ("city", None), ("city", "N/A"), ("city", "0"), ("airline", "Rosarío")]
    found = misspelt_names(spark.createDataFrame(rows, "kind string, name string")).collect()
    assert [tuple(r) for r in found] == [("city", "ROSARIA", "ROSARIO", 1, 1, 2)]


def test_rows_with_names_are_read_once(spark, tmp_path):
    rows = [("city", "Rosario")] * 3 + [("city", "ROSARIO ")] * 2 + [("city", "Rosaria"), ("city", None), ("city", ""), ("city", "A"), ("airline", "NULL")]
    spark.createDataFrame(rows, "kind string, name string").write.parquet(str(tmp_path / "named"))
    found = misspelt_names(spark.read.parquet(str(tmp_path / "named")))
    assert not any(str(tmp_path) in file for file in found.inputFiles())  # only the counted spellings are read from here on
    assert [tuple(r) for r in found.collect()] == [("city", "ROSARIA", "ROSARIO", 1, 1, 5)]


def test_forms_of_names_are_not_broadcast(spark, tmp_path):
    spark.createDataFrame([("k", "AB"), ("k", "AC")], "kind string, name string").write.parquet(str(tmp_path / "names"))
    plan = close_names(spark.read.parquet(str(tmp_path / "names")))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def shortest(edges):
    """Floyd and Warshall's plain search."""
    nodes, best = {n for a, b, _ in edges for n in (a, b)}, {}
    for a, b, length in edges:
        best[a, b] = min(length, best.get((a, b), math.inf))
    for via in nodes:
        for a in nodes:
            for b in nodes:
                way = best.get((a, via), math.inf) + best.get((via, b), math.inf)
                if a != b and way < best.get((a, b), math.inf):
                    best[a, b] = way
    return {k: v for k, v in best.items() if k[0] != k[1]}


def test_shortest_distances(spark):
    rng = random.Random(1)
    edges = [(f"n{rng.randrange(25)}", f"n{rng.randrange(25)}", float(rng.randrange(1, 90))) for _ in range(60)] + [(f"c{i}", f"c{i + 1}", 1.0) for i in range(9)]
    found = shortest_distances(spark.createDataFrame(edges, "src string, dst string, length double")).collect()
    assert {(r["src"], r["dst"]): r["length"] for r in found} == shortest(edges)


def test_detours_over_a_small_network(spark):
    places = {"AAA": (0, 0), "BBB": (0, 10), "CCC": (5, 5), "DDD": (-20, 5), "EEE": (40, 40)}
    registry = [(code, f" {lat}", str(lon)) for code, (lat, lon) in places.items()] + [("FFF", "12,5", "3"), ("GGG", None, "3")]
    routes = {("AAA", "BBB"): 70, ("AAA", "CCC"): 20, ("CCC", "BBB"): 0, ("BBB", "DDD"): 5, ("DDD", "AAA"): 1, ("EEE", "AAA"): 0, ("AAA", "FFF"): 9, ("AAA", "AAA"): 4}
    columns = "tipo_de_movimiento string, aeropuerto string, origen_destino string, pasajeros int"
    flights = spark.createDataFrame([("Despegue", a, b, n) for (a, b), n in routes.items()], columns)
    found = {r["airport"]: tuple(r)[1:] for r in alternative_hubs(flights, spark.createDataFrame(registry, "local string, latitud string, longitud string")).collect()}

    def km(a, b):
        (x, y), (u, v) = ([math.radians(d) for d in places[p]] for p in (a, b))
        return 6371 * math.acos(min(1, math.sin(x) * math.sin(u) + math.cos(x) * math.cos(u) * math.cos(v - y)))

    known = {r: n for r, n in routes.items() if set(r) <= set(places) and r[0] != r[1]}
    ways = shortest([(a, b, km(a, b)) for a, b in known])
    assert set(found) == set(places)
    for hub in places:
        via = [(n, ways[a, hub] + ways[hub, b] - km(a, b)) for (a, b), n in known.items() if hub not in (a, b) and (a, hub) in ways and (hub, b) in ways]
        people = sum(n for n, _ in via)
        assert found[hub][:2] == (len(via), people)
        assert found[hub][2] is None if not people else math.isclose(found[hub][2], sum(n * d for n, d in via) / people, rel_tol=1e-6)
