"""Which listings to choose, what an amenity adds to the price, and search by phrase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import non_empty
from staylens.operators.topk import top_k_per_group
from staylens.plans.guest_reviews import words_in
from staylens.session import cut_lineage

PHRASES = ("quiet room near the beach", "piso luminoso cerca playa")


def best_offers_by_market(listings: DataFrame) -> DataFrame:
    """Listings that no other of their market and room type beats on price, rating and capacity together.

    Only the lowest price for each rating and capacity can be unbeaten, so the comparison is
    between those, however many listings a market has.
    """
    rows = listings.select(
        "_id", F.col("address.market").alias("market"), "room_type", "price", F.col("review_scores.review_scores_rating").alias("rating"), "accommodates"
    ).where(non_empty(F.col("market")) & non_empty(F.col("room_type"))).dropna(subset=["price", "rating", "accommodates"])
    kind = ["market", "room_type"]
    lowest = cut_lineage(rows.groupBy(*kind, "rating", "accommodates").agg(F.min("price").alias("price")))
    a, b = lowest.alias("a"), lowest.alias("b")
    no_worse = (F.col("b.price") <= F.col("a.price")) & (F.col("b.rating") >= F.col("a.rating")) & (F.col("b.accommodates") >= F.col("a.accommodates"))
    other = (F.col("b.rating") > F.col("a.rating")) | (F.col("b.accommodates") > F.col("a.accommodates"))
    unbeaten = a.join(b, (F.col("a.market") == F.col("b.market")) & (F.col("a.room_type") == F.col("b.room_type")) & no_worse & other, "left_anti")
    return rows.join(unbeaten, [*kind, "rating", "accommodates", "price"], "left_semi").select(rows.columns)


BEST_OFFERS_BY_MARKET_SQL = """
WITH r AS (
  SELECT _id, address.market AS market, room_type, price, review_scores.review_scores_rating AS rating, accommodates FROM listings
  WHERE address.market <> '' AND room_type <> '' AND price IS NOT NULL AND rating IS NOT NULL AND accommodates IS NOT NULL
)
SELECT * FROM r a WHERE NOT EXISTS (
  FROM r b WHERE a.market = b.market AND a.room_type = b.room_type AND b.price <= a.price AND b.rating >= a.rating
    AND b.accommodates >= a.accommodates AND (b.price < a.price OR b.rating > a.rating OR b.accommodates > a.accommodates))
"""


def amenity_price_premium(listings: DataFrame) -> DataFrame:
    """Mean price of the listings with each amenity, beside that of peers without it.

    Peers share market, room type and capacity. Counts and sums of each group of peers, in
    total and by amenity, give both means, so no two listings are ever paired.
    """
    peers = ["market", "room_type", "accommodates"]
    rows = listings.where(non_empty(F.col("address.market")) & non_empty(F.col("room_type")) & (F.size("amenities") > 0)).select(
        F.col("address.market").alias("market"), "room_type", "accommodates", "price", F.array_distinct(F.filter("amenities", lambda x: x.isNotNull())).alias("amenities")
    ).dropna(subset=["accommodates", "price"])
    total = rows.groupBy(*peers).agg(F.count("*").alias("n"), F.sum("price").alias("sum"))
    offering = rows.select(*peers, "price", F.explode("amenities").alias("amenity")).groupBy(*peers, "amenity").agg(F.count("*").alias("own"), F.sum("price").alias("own_sum"))
    compared = offering.join(total, peers).where("n > own")
    others = (F.col("sum") - F.col("own_sum")).cast("double") / (F.col("n") - F.col("own"))
    listed = F.sum("own")
    return compared.groupBy("amenity").agg(
        listed.alias("listings"), (F.sum("own_sum").cast("double") / listed).alias("avg_price"), (F.sum(F.col("own") * others) / listed).alias("peer_price")
    )


AMENITY_PRICE_PREMIUM_SQL = """
WITH r AS (
  SELECT _id, address.market AS market, room_type, accommodates, price, amenities FROM listings
  WHERE address.market <> '' AND room_type <> '' AND price IS NOT NULL AND accommodates IS NOT NULL AND len(amenities) > 0
), o AS (
  SELECT DISTINCT _id, market, room_type, accommodates, price, amenity FROM (SELECT *, unnest(amenities) AS amenity FROM r) WHERE amenity IS NOT NULL
), p AS (
  SELECT o._id, o.amenity, o.price, avg(b.price) AS peer FROM o JOIN r b USING (market, room_type, accommodates)
  WHERE NOT coalesce(list_contains(b.amenities, o.amenity), false) GROUP BY ALL
)
SELECT amenity, count(*) AS listings, CAST(sum(price) AS DOUBLE) / count(*) AS avg_price, avg(peer) AS peer_price FROM p GROUP BY 1
"""


def listing_text_search(listings: DataFrame, phrases: Sequence[str] = PHRASES, k: int = 10) -> DataFrame:
    """The ``k`` listings whose title, summary and description match each phrase best.

    Rare words count more, repeats less and less, and long texts are held to more. Texts are
    read once, into the counts of the words asked for.
    """
    spark = listings.sparkSession
    asked = spark.createDataFrame([(p,) for p in phrases], "phrase string").select("phrase", F.array_distinct(words_in(F.col("phrase"))).alias("words")).collect()
    terms = sorted({w for row in asked for w in row["words"]})
    texts = F.concat(*(F.coalesce(words_in(F.col(c)), F.array().cast("array<string>")) for c in ("name", "summary", "description")))
    held = listings.select("_id", texts.alias("words")).where(F.size("words") > 0)
    counts = [(F.size("words") - F.size(F.array_remove("words", term))).alias(f"f{i}") for i, term in enumerate(terms)]
    counted = cut_lineage(held.select("_id", F.size("words").alias("length"), *counts))
    whole = counted.agg(F.count("*").alias("n"), F.avg("length").alias("mean"), *(F.count_if(F.col(f"f{i}") > 0).alias(f"f{i}") for i in range(len(terms)))).first()
    long = F.col("length") / F.lit(float(whole["mean"] or 1))
    scores = []
    for row in asked:
        parts = []
        for i in (terms.index(w) for w in row["words"]):
            f, holders = F.col(f"f{i}"), float(whole[f"f{i}"])
            parts.append(F.log(F.lit(1 + (whole["n"] - holders + 0.5) / (holders + 0.5))) * 2.2 * f / (f + 0.3 + 0.9 * long))
        hit = F.greatest(F.lit(0), F.lit(0), *(F.col(f"f{terms.index(w)}") for w in row["words"])) > 0
        scores.append(F.struct(F.lit(row["phrase"]).alias("phrase"), F.when(hit, F.round(sum(parts, F.lit(0.0)), 6)).alias("score")))
    found = counted.select("_id", F.explode(F.array(*scores)).alias("s")).select("_id", "s.*").where("score is not null")
    ranked = top_k_per_group(found, ["phrase"], [F.desc("score"), F.asc("_id")], k, spread_col="_id")
    return ranked.select("phrase", F.col("rank").cast("int").alias("rank"), "_id", "score")


LISTING_TEXT_SEARCH_SQL = r"""
WITH w AS (
  SELECT _id, list_transform(regexp_extract_all(concat_ws(' ', name, summary, description), '\p{L}[\p{L}\p{M}]*'), lambda x: lower(x)) AS words FROM listings
), t AS (SELECT _id, words, len(words) / (SELECT avg(len(words)) FROM w WHERE len(words) > 0) AS l FROM w WHERE len(words) > 0
), q AS (
  SELECT phrase, unnest(string_split(phrase, ' ')) AS word FROM (VALUES ('quiet room near the beach'), ('piso luminoso cerca playa')) p(phrase)
), f AS (SELECT phrase, word, _id, l, len(list_filter(words, lambda x: x = word)) AS f FROM q, t
), n AS (SELECT *, count(*) FILTER (WHERE f > 0) OVER (PARTITION BY phrase, word) AS n FROM f
), s AS (
  SELECT phrase, _id, round(sum(ln(1 + ((SELECT count(*) FROM t) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l)), 6) AS score FROM n WHERE f > 0 GROUP BY 1, 2
)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, _id) AS INTEGER) AS rank, _id, score FROM s QUALIFY rank <= 10
"""
