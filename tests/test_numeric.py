"""Exact half-up rounding against Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from staylens.functions.numeric import mean_half_up, percent_half_up, round_half_up_ratio


def _half_up(n: int, d: int, places: int = 2) -> float:
    with localcontext() as ctx:
        ctx.prec = 80
        q = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(q)


def test_ratio_matches_decimal_rounding(spark):
    rnd = random.Random(13)
    pairs = []
    for _ in range(3000):
        d = rnd.choice([1, 2, 3, 4, 7, 8, 200, 400, 10**6 + 3, rnd.randint(1, 10**9)])
        n = rnd.randint(-(10**11), 10**11)
        pairs.append((n, d))
    # Exact halves at the second decimal, both signs.
    pairs += [(2 * k + 1, 200) for k in range(-50, 50)] + [(-5, 1000), (5, 1000), (15, 1000), (10**11 + 5, 10**3)]
    df = spark.createDataFrame([(str(n), str(d)) for n, d in pairs], "n string, d string").select(
        F.col("n").cast("decimal(38,0)").alias("n"), F.col("d").cast("decimal(38,0)").alias("d")
    )
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [_half_up(n, d) for n, d in pairs]
    pct = [r[0] for r in df.where("n >= 0").select(percent_half_up(F.col("n"), F.col("d"))).collect()]
    assert pct == [_half_up(100 * n, d) for n, d in pairs if n >= 0]


def test_mean_of_money_matches_decimal(spark):
    rnd = random.Random(21)
    groups = {g: [Decimal(rnd.randint(0, 10**7)) / 100 for _ in range(rnd.randint(1, 40))] for g in range(300)}
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [(999, None)]
    df = spark.createDataFrame(rows, "g int, v decimal(18,2)")
    got = dict(df.groupBy("g").agg(mean_half_up(F.col("v")).alias("m")).collect())
    for g, vs in groups.items():
        cents = sum(int(v * 100) for v in vs)
        assert got[g] == _half_up(cents, 100 * len(vs))
    assert got[999] is None
