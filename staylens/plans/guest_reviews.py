"""What guests write, and where they go next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import utc_month
from staylens.functions.numeric import round_half_up_ratio
from staylens.functions.text import non_empty
from staylens.operators.sequence import with_previous
from staylens.operators.topk import top_k_per_group
from staylens.session import cut_lineage


def words_in(text: Column) -> Column:
    """The words of ``text``: a letter with the letters and marks after it, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}[\p{L}\p{M}]*)")), F.lower)


def market_distinctive_words(listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each market whose share of its comments leads most over all others'.

    Comments are read once, into a count for each market and word. A null word counts the
    comments themselves.
    """
    texts = listings.where(non_empty(F.col("address.market"))).select(F.col("address.market").alias("market"), F.explode("reviews.comments").alias("text"))
    found = F.array_append(F.array_distinct(words_in(F.col("text"))), F.lit(None).cast("string"))
    counts = texts.where("text is not null").select("market", F.explode(found).alias("word")).groupBy("market", "word").agg(F.count("*").alias("n"))
    counts = cut_lineage(counts)
    everywhere = counts.groupBy("word").agg(F.sum("n").alias("total"))
    comments = counts.where("word is null").select("market", F.col("n").alias("own"))
    whole = everywhere.where("word is null").select("total").first()
    rows = counts.where("word is not null").join(everywhere, "word").join(comments, "market")
    wide = {name: F.col(name).cast("decimal(38,0)") for name in ("n", "total", "own")}
    others = F.lit(whole["total"] if whole else 0).cast("decimal(38,0)") - wide["own"]
    # Shares over one denominator, so that their difference is rounded exactly.
    both = (wide["n"] * others - (wide["total"] - wide["n"]) * wide["own"]) * 100
    lead = F.when(others == 0, round_half_up_ratio(wide["n"] * 100, wide["own"], 4)).otherwise(round_half_up_ratio(both, wide["own"] * others, 4))
    leads = rows.select("market", "word", F.col("n").alias("comments"), lead.alias("lead"))
    ranked = top_k_per_group(leads, ["market"], [F.desc("lead"), F.asc("word")], k, spread_col="word")
    return ranked.select("market", F.col("rank").cast("int").alias("rank"), "word", "comments", "lead")


MARKET_DISTINCTIVE_WORDS_SQL = r"""
WITH c AS (
  SELECT address.market AS market, unnest(reviews).comments AS text FROM listings WHERE address.market <> ''
), t AS (
  SELECT market, row_number() OVER () AS id, text FROM c WHERE text IS NOT NULL
), m AS (SELECT market, count(*) AS own FROM t GROUP BY 1
), w AS (
  SELECT DISTINCT market, id, lower(unnest(regexp_extract_all(text, '\p{L}[\p{L}\p{M}]*'))) AS word FROM t
), n AS (SELECT market, word, count(*) AS n FROM w GROUP BY 1, 2
), s AS (
  SELECT market, word, n, own, CAST((SELECT count(*) FROM t) - own AS HUGEINT) AS others, CAST(sum(n) OVER (PARTITION BY word) - n AS HUGEINT) AS elsewhere
  FROM n JOIN m USING (market)
), d AS (
  SELECT market, word, n AS comments, CASE WHEN others = 0 THEN n ELSE n * others - elsewhere * own END * CAST(1000000 AS HUGEINT) AS a,
         own * CASE WHEN others = 0 THEN 1 ELSE others END AS b FROM s
), l AS (
  SELECT market, word, comments, CAST(sign(a) * ((2 * abs(a) + b) // (2 * b)) AS DOUBLE) / 10000 AS lead FROM d
)
SELECT market, CAST(row_number() OVER (PARTITION BY market ORDER BY lead DESC, word) AS INTEGER) AS rank, word, comments, lead
FROM l QUALIFY rank <= 10
"""


def guest_market_flows(listings: DataFrame) -> DataFrame:
    """How often a guest's next review was in another market, or in the same."""
    reviews = listings.where(non_empty(F.col("address.market"))).select(
        F.col("address.market").alias("market"), "_id", F.posexplode(F.arrays_zip("reviews.reviewer_id", "reviews.date")).alias("at", "review")
    )
    visits = reviews.select("market", "_id", "at", F.col("review.reviewer_id").alias("guest"), F.col("review.date").alias("date")).dropna(subset=["guest", "date"])
    moves = with_previous(visits, "guest", [F.col("date"), F.col("_id"), F.col("at")], ["market"], utc_month(F.col("date"))).where("has_prev")
    by_guest = moves.groupBy(F.col("prev_market").alias("from_market"), F.col("market").alias("to_market"), "guest").agg(F.count("*").alias("n"))
    return by_guest.groupBy("from_market", "to_market").agg(F.sum("n").alias("moves"), F.count("*").alias("guests"))


GUEST_MARKET_FLOWS_SQL = """
WITH r AS (
  SELECT address.market AS market, _id, generate_subscripts(reviews, 1) AS place, unnest(reviews) AS r FROM listings WHERE address.market <> ''
), p AS (
  SELECT r.reviewer_id AS guest, market AS to_market, lag(market) OVER (PARTITION BY r.reviewer_id ORDER BY r.date, _id, place) AS from_market
  FROM r WHERE r.reviewer_id IS NOT NULL AND r.date IS NOT NULL
)
SELECT from_market, to_market, count(*) AS moves, count(DISTINCT guest) AS guests FROM p WHERE from_market IS NOT NULL GROUP BY 1, 2
"""
