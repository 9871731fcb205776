"""Operators on small built inputs, checked against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F
from staylens.operators.pairs import top_pairs
from staylens.operators.quantiles import exact_median
from staylens.operators.topk import top_k_per_group
from tests.conftest import rows_of


def test_exact_median_even_and_odd_with_ties(spark):
    vals = {"a": ["1.00", "2.00", "2.00", "9.00"], "b": ["5.00"], "c": ["1.00", "3.00", "3.00"]}
    rows = [(g, Decimal(v)) for g, vs in vals.items() for v in vs] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v decimal(18,2)")
    got = dict(rows_of(exact_median(df, ["g"], "v")))
    assert got == {"a": 2.0, "b": 5.0, "c": 3.0}


def test_top_k_matches_sorting(spark):
    rnd = random.Random(5)
    rows = [("hot" if i % 3 else f"g{i % 7}", f"k{i:04d}", rnd.randint(0, 20)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, key string, n int")
    for k in (1, 3):
        got = rows_of(top_k_per_group(df, ["g"], [F.desc("n"), F.asc("key")], k, spread_col="key").select("g", "rank", "key"))
        want = []
        for g in sorted({r[0] for r in rows}):
            ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:k]
            want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
        assert sorted(got) == sorted(want)


def test_top_pairs_matches_brute_force_with_pruning(spark):
    rnd = random.Random(11)
    labels = [f"L{i:02d}" for i in range(40)]
    weights = [1.0 / (i + 1) for i in range(40)]
    sets = []
    for _ in range(300):
        picked = sorted(set(rnd.choices(labels, weights=weights, k=rnd.randint(0, 8))))
        sets.append((picked,))
    df = spark.createDataFrame(sets, "labels array<string>")
    counts = Counter(p for (s,) in sets for p in itertools.combinations(s, 2))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    for start in (2, 5, 256):
        got = rows_of(top_pairs(df, "labels", 10, start_items=start))
        assert got == [(a, b, n) for (a, b), n in want]


def test_previous_in_order_with_a_hot_key(spark):
    from staylens.operators.sequence import with_previous

    rnd = random.Random(2)
    # One key holds most rows; order ties are broken by the unique id.
    rows = [("hot" if i % 4 else f"k{i % 9}", rnd.randint(0, 50), i, rnd.choice([None, 1, 2])) for i in range(800)]
    df = spark.createDataFrame(rows, "key string, t int, id int, v int").repartition(7)
    order = [F.col("t"), F.col("id")]
    want = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            want[r[2]] = (i > 0, seq[i - 1][3] if i > 0 else None)
    for days in (1, 7, 100):
        steps = with_previous(df, "key", order, ["v"], F.floor(F.col("t") / days))
        got = {r["id"]: (r["has_prev"], r["prev_v"]) for r in steps.collect()}
        assert got == want


def test_top_pairs_among_thousands_of_rare_labels(spark):
    rnd = random.Random(4)
    # Most pairs occur once, and the best ones hold labels outside the first count.
    sets = [(sorted({f"r{rnd.randrange(5000):04d}" for _ in range(6)}),) for _ in range(1500)]
    sets += [(["x", "y"],)] * 4
    df = spark.createDataFrame(sets, "labels array<string>")
    counts = Counter(p for (s,) in sets for p in itertools.combinations(s, 2))
    for k in (3, 40):
        want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        got = rows_of(top_pairs(df, "labels", k, start_items=20))
        assert got == [(a, b, n) for (a, b), n in want]


def test_top_k_slice_path_matches_sorting(spark, monkeypatch):
    from staylens.operators import topk

    monkeypatch.setattr(topk, "GROUP_LIMIT_THRESHOLD", 1)
    rnd = random.Random(8)
    rows = [("hot" if i % 2 else "cold", f"k{i:04d}", rnd.randint(0, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, key string, n int")
    got = rows_of(topk.top_k_per_group(df, ["g"], [F.desc("n"), F.asc("key")], 4, spread_col="key", buckets=8)
                  .select("g", "rank", "key"))
    want = []
    for g in ("cold", "hot"):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:4]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert sorted(got) == sorted(want)
