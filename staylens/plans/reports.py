"""The six listing reports.

Each report takes a listing-shaped DataFrame: the listing collection itself,
or catalog, facts and dimensions joined back on the key (the columns are the
same). Constants are parameters with the documented defaults, and each report
returns a lazy DataFrame; nothing is printed or swallowed.

Ties at a limit are broken explicitly, so every report is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.numeric import mean_half_up, percent_half_up, round_money
from staylens.functions.text import array_has_keyword, label_rank, non_empty
from staylens.plans.oracle_sql import mean2, pct2

# Keyword families of the amenity report: an amenity label, lower-cased,
# matches a family when it contains one of these substrings.
WIFI_WORDS = ("wifi", "internet")
BREAKFAST_WORDS = ("breakfast",)
CABLE_TV_WORDS = ("tv", "television", "cable")

# Output order of the amenity report.
AMENITY_CATEGORIES = ("all_three", "wifi", "breakfast", "cable_tv")

# Cancellation policies, lower-cased, that count as flexible.
FLEXIBLE_POLICIES = ("flexible", "super_lenient_60")


def price_by_type_country(listings: DataFrame, minimum: int = 3, limit: int = 15) -> DataFrame:
    """Average nightly price per property type and country, highest first.

    Only rows with a non-empty property type and country and a price count,
    so a group's size is its number of priced listings. Groups smaller than
    ``minimum`` drop; the ``limit`` highest rounded averages are returned,
    ties by property type and then country.
    """
    rows = listings.select(
        F.col("property_type"),
        F.col("address.country").alias("country"),
        F.col("price"),
    ).where(non_empty(F.col("property_type")) & non_empty(F.col("country")) & F.col("price").isNotNull())
    groups = (
        rows.groupBy("property_type", "country")
        .agg(F.count(F.lit(1)).alias("listings"), mean_half_up(F.col("price")).alias("avg_price"))
        .where(F.col("listings") >= minimum)
    )
    return groups.orderBy(F.desc("avg_price"), "property_type", "country").limit(limit)


PRICE_BY_TYPE_COUNTRY_SQL = f"""
SELECT property_type, address.country AS country, count(*) AS listings,
       {mean2('price')} AS avg_price
FROM listings
WHERE property_type IS NOT NULL AND property_type <> ''
  AND address.country IS NOT NULL AND address.country <> ''
  AND price IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 3
ORDER BY avg_price DESC, property_type, country
LIMIT 15
"""


def availability_by_market(listings: DataFrame, minimum: int = 5) -> DataFrame:
    """Average days available in the next year per market, for every market with
    at least ``minimum`` listings that report it. Markets compare exactly as stored."""
    rows = listings.select(
        F.col("address.market").alias("market"),
        F.col("availability.availability_365").alias("availability_365"),
    ).where(non_empty(F.col("market")) & F.col("availability_365").isNotNull())
    groups = (
        rows.groupBy("market")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            mean_half_up(F.col("availability_365"), value_places=0).alias("avg_availability"),
        )
        .where(F.col("listings") >= minimum)
    )
    return groups.orderBy(F.desc("avg_availability"), "market")


AVAILABILITY_BY_MARKET_SQL = f"""
SELECT address.market AS market, count(*) AS listings,
       {mean2('availability.availability_365', 0)} AS avg_availability
FROM listings
WHERE address.market IS NOT NULL AND address.market <> ''
  AND availability.availability_365 IS NOT NULL
GROUP BY 1
HAVING count(*) >= 5
ORDER BY avg_availability DESC, market
"""


def most_reviewed_listings(listings: DataFrame, min_rating: int = 80, limit: int = 10) -> DataFrame:
    """The listings with the highest stored review counter among those rated
    strictly above ``min_rating``; ties by key. Name, market and price pass
    through even when null."""
    rows = listings.select(
        "_id",
        "name",
        F.col("address.market").alias("market"),
        F.col("number_of_reviews").alias("reviews"),
        F.col("review_scores.review_scores_rating").alias("rating"),
        round_money(F.col("price")).alias("price"),
    ).where((F.col("rating") > min_rating) & F.col("reviews").isNotNull())
    return rows.orderBy(F.desc("reviews"), "_id").limit(limit)


MOST_REVIEWED_LISTINGS_SQL = """
SELECT _id, name, address.market AS market, number_of_reviews AS reviews,
       review_scores.review_scores_rating AS rating, CAST(round(price, 2) AS DOUBLE) AS price
FROM listings
WHERE review_scores.review_scores_rating > 80 AND number_of_reviews IS NOT NULL
QUALIFY row_number() OVER (ORDER BY number_of_reviews DESC, _id) <= 10
ORDER BY reviews DESC, _id
"""


def flexible_policy_share(listings: DataFrame, minimum: int = 3, limit: int = 15) -> DataFrame:
    """Markets with the most flexible-cancellation listings and each one's share.

    The share's denominator sums all markets that pass ``minimum``, taken
    before the limit, so the returned shares may total under 100. The share
    window runs over the aggregated rows only (one per market).
    """
    rows = listings.select(
        F.col("address.market").alias("market"), F.col("cancellation_policy")
    ).where(non_empty(F.col("market")) & F.lower(F.col("cancellation_policy")).isin(*FLEXIBLE_POLICIES))
    groups = rows.groupBy("market").agg(F.count(F.lit(1)).alias("listings")).where(F.col("listings") >= minimum)
    with_total = groups.withColumn("total", F.sum("listings").over(Window.partitionBy()))
    shared = with_total.select("market", "listings", percent_half_up(F.col("listings"), F.col("total")).alias("pct_of_total"))
    return shared.orderBy(F.desc("listings"), "market").limit(limit)


FLEXIBLE_POLICY_SHARE_SQL = f"""
WITH g AS (
  SELECT address.market AS market, count(*) AS listings
  FROM listings
  WHERE address.market IS NOT NULL AND address.market <> ''
    AND lower(cancellation_policy) IN ('flexible', 'super_lenient_60')
  GROUP BY 1 HAVING count(*) >= 3
), t AS (SELECT sum(listings) AS total FROM g)
SELECT market, listings, {pct2('listings', 'total')} AS pct_of_total
FROM g, t
ORDER BY listings DESC, market
LIMIT 15
"""


def superhost_portfolios(listings: DataFrame, min_declared: int = 4, limit: int = 20) -> DataFrame:
    """Superhosts declaring at least ``min_declared`` listings, with their markets.

    Hosts are grouped by display name and declared count, so namesakes with
    the same count merge. ``listings`` is the declared count. An empty market
    counts as a market; null does not. The market set is built with partial
    aggregation, so a host spread over many rows never gathers its rows in one
    task.
    """
    rows = listings.select(
        F.col("host.host_name").alias("host_name"),
        F.col("host.host_listings_count").alias("listings"),
        F.col("host.host_is_superhost").alias("is_superhost"),
        F.col("address.market").alias("market"),
    ).where(
        (F.col("is_superhost") == F.lit(True))
        & (F.col("listings") >= min_declared)
        & non_empty(F.col("host_name"))
    )
    groups = rows.groupBy("host_name", "listings", "is_superhost").agg(
        F.sort_array(F.collect_set("market")).alias("markets")
    )
    out = groups.select(
        "host_name",
        "listings",
        F.size("markets").cast("bigint").alias("market_count"),
        "markets",
        "is_superhost",
    )
    return out.orderBy(F.desc("listings"), "host_name").limit(limit)


SUPERHOST_PORTFOLIOS_SQL = """
SELECT host.host_name AS host_name, host.host_listings_count AS listings,
       count(DISTINCT address.market) AS market_count,
       list_sort(list_distinct(list(address.market) FILTER (WHERE address.market IS NOT NULL))) AS markets,
       true AS is_superhost
FROM listings
WHERE host.host_is_superhost = true AND host.host_listings_count >= 4
  AND host.host_name IS NOT NULL AND host.host_name <> ''
GROUP BY 1, 2
ORDER BY listings DESC, host_name
LIMIT 20
"""


def amenity_flags(listings: DataFrame) -> DataFrame:
    """Listings with a non-empty amenity list and their three keyword flags."""
    rows = listings.select("_id", F.col("address.market").alias("market"), "amenities").where(
        F.col("amenities").isNotNull() & (F.size("amenities") > 0)
    )
    return rows.select(
        "_id",
        "market",
        array_has_keyword(F.col("amenities"), WIFI_WORDS).alias("wifi"),
        array_has_keyword(F.col("amenities"), BREAKFAST_WORDS).alias("breakfast"),
        array_has_keyword(F.col("amenities"), CABLE_TV_WORDS).alias("cable_tv"),
    )


def amenity_coverage(listings: DataFrame) -> DataFrame:
    """How many listings offer wifi, breakfast, cable TV, and all three.

    Matching is by substring of the lower-cased labels, and the counts are not
    exclusive. One pass computes all four counts; the result always has four
    rows in a fixed order.
    """
    flags = amenity_flags(listings)
    counts = flags.agg(
        F.count_if(F.col("wifi") & F.col("breakfast") & F.col("cable_tv")).alias("all_three"),
        F.count_if("wifi").alias("wifi"),
        F.count_if("breakfast").alias("breakfast"),
        F.count_if("cable_tv").alias("cable_tv"),
    )
    long = counts.unpivot([], list(AMENITY_CATEGORIES), "category", "listings")
    return (
        long.select("category", F.col("listings").cast("bigint").alias("listings"))
        .orderBy(label_rank(F.col("category"), AMENITY_CATEGORIES))
    )


_HAS = "len(list_filter(amenities, lambda x: x IS NOT NULL AND ({}))) > 0"


def _duck_flag(words) -> str:
    return _HAS.format(" OR ".join(f"contains(lower(x), '{w}')" for w in words))


AMENITY_COVERAGE_SQL = f"""
WITH f AS (
  SELECT {_duck_flag(WIFI_WORDS)} AS wifi, {_duck_flag(BREAKFAST_WORDS)} AS breakfast,
         {_duck_flag(CABLE_TV_WORDS)} AS cable_tv
  FROM listings WHERE amenities IS NOT NULL AND len(amenities) > 0
)
SELECT 'all_three' AS category, CAST(count(*) FILTER (WHERE wifi AND breakfast AND cable_tv) AS BIGINT) AS listings FROM f
UNION ALL SELECT 'wifi', CAST(count(*) FILTER (WHERE wifi) AS BIGINT) FROM f
UNION ALL SELECT 'breakfast', CAST(count(*) FILTER (WHERE breakfast) AS BIGINT) FROM f
UNION ALL SELECT 'cable_tv', CAST(count(*) FILTER (WHERE cable_tv) AS BIGINT) FROM f
"""

REPORTS = {
    "price_by_type_country": price_by_type_country,
    "availability_by_market": availability_by_market,
    "most_reviewed_listings": most_reviewed_listings,
    "flexible_policy_share": flexible_policy_share,
    "superhost_portfolios": superhost_portfolios,
    "amenity_coverage": amenity_coverage,
}
