"""Reports on the reviews embedded in listing documents.

Reviews are exploded once per query; per-reviewer and per-market counts are
partial aggregations, so a prolific reviewer or a large market does not land
in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import utc_month
from staylens.functions.text import non_empty

REVIEW_COLUMNS = ["review_id", "listing_id", "date", "reviewer_id", "reviewer_name", "comments"]


def flatten_reviews(listings: DataFrame) -> DataFrame:
    """One row per non-null review element, keyed by listing and 0-based position."""
    exploded = listings.select(F.col("_id").alias("listing_key"), F.posexplode("reviews").alias("position", "r"))
    return exploded.where(F.col("r").isNotNull()).select(
        "listing_key",
        F.col("position").cast("int").alias("position"),
        F.col("r._id").alias("review_id"),
        F.col("r.listing_id").alias("listing_id"),
        F.col("r.date").alias("date"),
        F.col("r.reviewer_id").alias("reviewer_id"),
        F.col("r.reviewer_name").alias("reviewer_name"),
        F.col("r.comments").alias("comments"),
    )


REVIEWS_FLATTEN_SQL = """
SELECT listing_key, CAST(position AS INTEGER) AS position, r._id AS review_id, r.listing_id AS listing_id,
       r.date AS date, r.reviewer_id AS reviewer_id, r.reviewer_name AS reviewer_name, r.comments AS comments
FROM (
  SELECT _id AS listing_key, unnest(reviews) AS r, unnest(range(len(reviews))) AS position
  FROM listings WHERE reviews IS NOT NULL
) WHERE r IS NOT NULL
"""


def review_activity_by_month(listings: DataFrame) -> DataFrame:
    """Reviews, distinct reviewers and distinct listings per market and UTC month."""
    used = F.arrays_zip(F.col("reviews.date").alias("date"), F.col("reviews.reviewer_id").alias("reviewer_id"))
    rows = listings.where(non_empty(F.col("address.market"))).select(
        "_id", F.col("address.market").alias("market"), F.explode(used).alias("r")
    ).where(F.col("r.date").isNotNull())
    return rows.groupBy("market", utc_month(F.col("r.date")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct(F.col("r.reviewer_id")).alias("reviewers"),
        F.count_distinct("_id").alias("listings"),
    )


REVIEW_ACTIVITY_BY_MONTH_SQL = """
SELECT market, CAST(date_trunc('month', r.date AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS reviews,
       count(DISTINCT r.reviewer_id) AS reviewers, count(DISTINCT _id) AS listings
FROM (SELECT _id, address.market AS market, unnest(reviews) AS r FROM listings
      WHERE address.market IS NOT NULL AND address.market <> '')
WHERE r IS NOT NULL AND r.date IS NOT NULL
GROUP BY 1, 2
"""


def top_reviewers(listings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` reviewers with the most embedded reviews, with the listings and
    markets they reviewed; ties by reviewer id.

    Reviews are counted first, so distinct listings and markets are only gathered for
    the ``k`` reviewers found.
    """
    rows = listings.select(
        "_id", F.col("address.market").alias("market"), F.explode("reviews.reviewer_id").alias("reviewer_id")
    ).where(F.col("reviewer_id").isNotNull())
    order = [F.desc("reviews"), F.asc("reviewer_id")]
    top = rows.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("reviews")).orderBy(*order).limit(k)
    counts = rows.join(F.broadcast(top), "reviewer_id").groupBy("reviewer_id", "reviews").agg(
        F.count_distinct("_id").alias("listings"), F.count_distinct("market").alias("markets")
    )
    return counts.orderBy(*order)


TOP_REVIEWERS_SQL = """
SELECT r.reviewer_id AS reviewer_id, count(*) AS reviews, count(DISTINCT _id) AS listings,
       count(DISTINCT market) AS markets
FROM (SELECT _id, address.market AS market, unnest(reviews) AS r FROM listings)
WHERE r IS NOT NULL AND r.reviewer_id IS NOT NULL
GROUP BY 1
QUALIFY row_number() OVER (ORDER BY count(*) DESC, r.reviewer_id) <= 20
"""


def review_count_mismatch(listings: DataFrame) -> DataFrame:
    """Listings whose stored review counter disagrees with their embedded reviews."""
    embedded = F.when(F.col("reviews._id").isNotNull(), F.size("reviews._id"))
    rows = listings.select(
        "_id", "number_of_reviews", embedded.cast("int").alias("embedded")
    ).withColumn("difference", F.col("number_of_reviews") - F.col("embedded").cast("bigint"))
    return rows.where(
        F.col("number_of_reviews").isNull() | F.col("embedded").isNull() | (F.col("difference") != 0)
    )


REVIEW_COUNT_MISMATCH_SQL = """
SELECT _id, number_of_reviews, CAST(len(reviews) AS INTEGER) AS embedded,
       number_of_reviews - len(reviews) AS difference
FROM listings
WHERE number_of_reviews IS NULL OR reviews IS NULL OR number_of_reviews <> len(reviews)
"""
