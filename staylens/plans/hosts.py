"""Host reports: the host copies carried on each listing, seen by host identity.

Hosts repeat on every listing they own, and one host may own a large share of
all listings. Every per-host computation here is a partial aggregation (sets
and arg-max merge map-side), never a window over a host's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _host_id():
    return F.col("host.host_id")


def _host_rows(listings: DataFrame) -> DataFrame:
    return listings.where(_host_id().isNotNull())


def _distinct_with_null(c: str):
    """Distinct values of ``c`` with null counted as one more value."""
    return F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def host_attribute_conflicts(listings: DataFrame) -> DataFrame:
    """Hosts whose copies disagree on name, superhost flag or declared listing count."""
    rows = _host_rows(listings).select(
        _host_id().alias("host_id"),
        F.col("host.host_name").alias("n"),
        F.col("host.host_is_superhost").alias("f"),
        F.col("host.host_listings_count").alias("d"),
    )
    out = rows.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        _distinct_with_null("n").alias("names"),
        _distinct_with_null("f").alias("flags"),
        _distinct_with_null("d").alias("declared"),
    )
    return out.where((F.col("names") > 1) | (F.col("flags") > 1) | (F.col("declared") > 1))


HOST_ATTRIBUTE_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT host.host_id AS host_id, count(*) AS listings,
         count(DISTINCT host.host_name) + max(CASE WHEN host.host_name IS NULL THEN 1 ELSE 0 END) AS names,
         count(DISTINCT host.host_is_superhost) + max(CASE WHEN host.host_is_superhost IS NULL THEN 1 ELSE 0 END) AS flags,
         count(DISTINCT host.host_listings_count) + max(CASE WHEN host.host_listings_count IS NULL THEN 1 ELSE 0 END) AS declared
  FROM listings WHERE host.host_id IS NOT NULL GROUP BY 1
) WHERE names > 1 OR flags > 1 OR declared > 1
"""


def host_dimension(listings: DataFrame) -> DataFrame:
    """One row per host identity, copied from its most recently scraped listing.

    The source listing has the greatest ``last_scraped`` (null ranks lowest),
    ties by smallest key. ``min_by`` over an ordering struct merges map-side.
    """
    rows = _host_rows(listings)
    order = F.struct(
        F.col("last_scraped").isNull().alias("no_time"),
        (-F.unix_micros("last_scraped")).alias("newest_first"),
        F.col("_id").alias("key"),
    )
    chosen = F.struct(
        F.col("host.host_name").alias("host_name"),
        F.col("host.host_is_superhost").alias("host_is_superhost"),
        F.col("host.host_listings_count").alias("host_listings_count"),
        F.col("host.host_location").alias("host_location"),
        F.col("_id").alias("source_id"),
    )
    picked = rows.groupBy(_host_id().alias("host_id")).agg(
        F.min_by(chosen, order).alias("h"), F.count(F.lit(1)).alias("listings")
    )
    return picked.select(
        "host_id",
        "h.host_name",
        "h.host_is_superhost",
        "h.host_listings_count",
        "h.host_location",
        "h.source_id",
        "listings",
    )


HOST_DIMENSION_SQL = """
SELECT host_id, host_name, host_is_superhost, host_listings_count, host_location, source_id, listings FROM (
  SELECT host.host_id AS host_id, host.host_name AS host_name, host.host_is_superhost AS host_is_superhost,
         host.host_listings_count AS host_listings_count, host.host_location AS host_location, _id AS source_id,
         count(*) OVER (PARTITION BY host.host_id) AS listings,
         row_number() OVER (PARTITION BY host.host_id ORDER BY last_scraped DESC NULLS LAST, _id) AS rn
  FROM listings WHERE host.host_id IS NOT NULL
) WHERE rn = 1
"""


def host_namesake_groups(listings: DataFrame) -> DataFrame:
    """Display names shared by two or more host identities."""
    rows = _host_rows(listings).where(F.col("host.host_name").isNotNull()).select(
        F.col("host.host_name").alias("host_name"),
        _host_id().alias("host_id"),
        F.col("host.host_is_superhost").alias("sh"),
    )
    out = rows.groupBy("host_name").agg(
        F.count_distinct("host_id").alias("host_ids"),
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct(F.when(F.col("sh") == F.lit(True), F.col("host_id"))).alias("superhost_ids"),
    )
    return out.where(F.col("host_ids") >= 2)


HOST_NAMESAKE_GROUPS_SQL = """
SELECT * FROM (
  SELECT host.host_name AS host_name, count(DISTINCT host.host_id) AS host_ids, count(*) AS listings,
         count(DISTINCT CASE WHEN host.host_is_superhost THEN host.host_id END) AS superhost_ids
  FROM listings WHERE host.host_id IS NOT NULL AND host.host_name IS NOT NULL GROUP BY 1
) WHERE host_ids >= 2
"""


def host_portfolios_by_id(listings: DataFrame) -> DataFrame:
    """Per host identity: listing rows, declared counts, names used, markets covered."""
    rows = _host_rows(listings).select(
        _host_id().alias("host_id"),
        F.col("host.host_listings_count").alias("declared"),
        F.col("host.host_name").alias("host_name"),
        F.col("address.market").alias("market"),
        F.col("host.host_is_superhost").alias("sh"),
    )
    out = rows.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("declared").alias("declared_min"),
        F.max("declared").alias("declared_max"),
        F.count_distinct("host_name").alias("names"),
        F.sort_array(F.collect_set("market")).alias("markets"),
        F.count_if(F.coalesce(F.col("sh"), F.lit(False))).alias("superhost_listings"),
    )
    return out.select(
        "host_id",
        "listings",
        "declared_min",
        "declared_max",
        "names",
        F.size("markets").cast("bigint").alias("market_count"),
        "markets",
        "superhost_listings",
    )


HOST_PORTFOLIOS_BY_ID_SQL = """
SELECT host.host_id AS host_id, count(*) AS listings,
       min(host.host_listings_count) AS declared_min, max(host.host_listings_count) AS declared_max,
       count(DISTINCT host.host_name) AS names, count(DISTINCT address.market) AS market_count,
       coalesce(list_sort(list_distinct(list(address.market) FILTER (WHERE address.market IS NOT NULL))), []) AS markets,
       count(*) FILTER (WHERE host.host_is_superhost) AS superhost_listings
FROM listings WHERE host.host_id IS NOT NULL GROUP BY 1
"""


def host_market_concentration(listings: DataFrame) -> DataFrame:
    """Per host identity: listings with a market, markets covered, the largest
    market (ties by name), its share of the host's listings, and the
    Herfindahl index of the host's listings over markets (1 = one market).

    Listings are first counted per (host, market), so a host with a very large
    portfolio is reduced to one row per market before its own aggregation.
    """
    from staylens.functions.numeric import percent_half_up

    per_market = (
        _host_rows(listings)
        .where(F.col("address.market").isNotNull() & (F.col("address.market") != ""))
        .groupBy(_host_id().alias("host_id"), F.col("address.market").alias("market"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_host = per_market.groupBy("host_id").agg(
        F.sum("n").alias("listings"),
        F.count(F.lit(1)).alias("markets"),
        F.min_by(F.struct("market", "n"), F.struct((-F.col("n")).alias("neg"), F.col("market"))).alias("top"),
        F.sum(F.col("n") * F.col("n")).alias("sq"),
    )
    return per_host.select(
        "host_id",
        "listings",
        "markets",
        F.col("top.market").alias("top_market"),
        percent_half_up(F.col("top.n"), F.col("listings")).alias("top_share"),
        F.round(F.col("sq").cast("double") / (F.col("listings").cast("double") ** 2), 4).alias("hhi"),
    )


HOST_MARKET_CONCENTRATION_SQL = """
WITH p AS (
  SELECT host.host_id AS host_id, address.market AS market, count(*) AS n FROM listings
  WHERE host.host_id IS NOT NULL AND address.market IS NOT NULL AND address.market <> '' GROUP BY 1, 2
), h AS (
  SELECT host_id, sum(n) AS listings, count(*) AS markets, arg_min(market, (-n, market)) AS top_market,
         max(n) AS top_n, sum(n * n) AS sq
  FROM p GROUP BY 1
)
SELECT host_id, CAST(listings AS BIGINT) AS listings, markets, top_market,
       CAST((2 * CAST(top_n AS HUGEINT) * 10000 + listings) // (2 * listings) AS DOUBLE) / 100.0 AS top_share,
       round(CAST(sq AS DOUBLE) / (CAST(listings AS DOUBLE) * listings), 4) AS hhi
FROM h
"""
