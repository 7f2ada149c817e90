"""Aggregations on made-up rows where one key holds a third of all rows."""

from __future__ import annotations

import collections
import contextlib
import io

from pyspark.sql import functions as F

from cuenca.operators.aggregate import count_by, share_of_total, top_k
from cuenca.plans import rentals as rt


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def skewed_rows(n=9000):
    # Made-up rows: key HOT holds a third of them, the rest spread over 300 keys.
    return [("HOT" if i % 3 == 0 else f"K{i % 300:03d}", i % 7) for i in range(n)]


def test_hot_key_counts_are_exact_and_combined_before_the_shuffle(spark):
    data = skewed_rows()
    df = spark.createDataFrame(data, "k string, v int").repartition(8)
    counts = count_by(df, "k", out="n")
    assert dict(tuple(r) for r in counts.collect()) == dict(collections.Counter(k for k, _ in data))
    assert "partial_count" in plan_text(counts)
    shares = {r["k"]: r["share"] for r in share_of_total(counts, "n").collect()}
    assert abs(shares["HOT"] - 1 / 3) < 1e-12
    assert [r["k"] for r in top_k(counts, "n", 1, ["k"]).collect()] == ["HOT"]


def test_hot_owner_distinct_cities(spark):
    data = [(777 if i % 3 == 0 else i % 500, f"City {i % 40}") for i in range(9000)]
    rentals = spark.createDataFrame(data, "owner_id int, city string").repartition(8)
    top = rt.top_owners(rentals, k=3)
    rows = top.collect()
    assert rows[0]["owner_id"] == 777 and rows[0]["rentals"] == 3000
    assert rows[0]["cities"] == len({c for o, c in data if o == 777})
    text = plan_text(top)
    assert "partial_count" in text and text.count("HashAggregate") >= 4
