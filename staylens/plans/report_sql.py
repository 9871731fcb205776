"""The six listing reports as Spark SQL over a temporary view.

Teams that keep report logic in SQL can run these texts against any
listing-shaped table: the runner registers the table under a view name unique
to the call (dropped again once the query is analysed), passes thresholds and
limits as named parameters, and returns the lazy result. The texts compute exactly what the DataFrame reports compute,
including exact half-up rounding (sums of whole hundredths divided with
integer arithmetic) and the tie-breakers at each limit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

# Exact mean of a money column rounded half away from zero to 2 places, as a double.
_MEAN_MONEY = (
    "CAST(sign(sum(CAST({c} * 100 AS DECIMAL(38,0)))) * "
    "((2 * abs(sum(CAST({c} * 100 AS DECIMAL(38,0)))) * 100 + count({c}) * 100) "
    "div (2 * count({c}) * 100)) AS DOUBLE) / 100.0"
)
_MEAN_WHOLE = (
    "CAST(sign(sum(CAST({c} AS DECIMAL(38,0)))) * "
    "((2 * abs(sum(CAST({c} AS DECIMAL(38,0)))) * 100 + count({c})) "
    "div (2 * count({c}))) AS DOUBLE) / 100.0"
)

REPORT_SQL = {
    "price_by_type_country": f"""
        SELECT property_type, address.country AS country, count(*) AS listings,
               {_MEAN_MONEY.format(c="price")} AS avg_price
        FROM {{view}}
        WHERE property_type IS NOT NULL AND property_type != ''
          AND address.country IS NOT NULL AND address.country != '' AND price IS NOT NULL
        GROUP BY property_type, address.country
        HAVING count(*) >= :minimum
        ORDER BY avg_price DESC, property_type, country
        LIMIT :limit""",
    "availability_by_market": f"""
        SELECT address.market AS market, count(*) AS listings,
               {_MEAN_WHOLE.format(c="availability.availability_365")} AS avg_availability
        FROM {{view}}
        WHERE address.market IS NOT NULL AND address.market != ''
          AND availability.availability_365 IS NOT NULL
        GROUP BY address.market
        HAVING count(*) >= :minimum
        ORDER BY avg_availability DESC, market""",
    "most_reviewed_listings": """
        SELECT _id, name, address.market AS market, number_of_reviews AS reviews,
               review_scores.review_scores_rating AS rating, CAST(round(price, 2) AS DOUBLE) AS price
        FROM {view}
        WHERE review_scores.review_scores_rating > :min_rating AND number_of_reviews IS NOT NULL
        ORDER BY reviews DESC, _id
        LIMIT :limit""",
    "flexible_policy_share": """
        WITH g AS (
          SELECT address.market AS market, count(*) AS listings
          FROM {view}
          WHERE address.market IS NOT NULL AND address.market != ''
            AND lower(cancellation_policy) IN ('flexible', 'super_lenient_60')
          GROUP BY address.market
          HAVING count(*) >= :minimum
        ), t AS (SELECT market, listings, sum(listings) OVER () AS total FROM g)
        SELECT market, listings,
               CAST((2 * CAST(listings AS DECIMAL(38,0)) * 10000 + total) div (2 * total) AS DOUBLE) / 100.0
                 AS pct_of_total
        FROM t
        ORDER BY listings DESC, market
        LIMIT :limit""",
    "superhost_portfolios": """
        SELECT host.host_name AS host_name, host.host_listings_count AS listings,
               CAST(size(collect_set(address.market)) AS BIGINT) AS market_count,
               sort_array(collect_set(address.market)) AS markets, host.host_is_superhost AS is_superhost
        FROM {view}
        WHERE host.host_is_superhost = true AND host.host_listings_count >= :min_declared
          AND host.host_name IS NOT NULL AND host.host_name != ''
        GROUP BY host.host_name, host.host_listings_count, host.host_is_superhost
        ORDER BY listings DESC, host_name
        LIMIT :limit""",
    "amenity_coverage": """
        WITH f AS (
          SELECT coalesce(exists(amenities, x -> contains(lower(x), 'wifi') OR contains(lower(x), 'internet')), false) AS wifi,
                 coalesce(exists(amenities, x -> contains(lower(x), 'breakfast')), false) AS breakfast,
                 coalesce(exists(amenities, x -> contains(lower(x), 'tv') OR contains(lower(x), 'television')
                                              OR contains(lower(x), 'cable')), false) AS cable_tv
          FROM {view}
          WHERE amenities IS NOT NULL AND size(amenities) > 0
        ), c AS (
          SELECT count_if(wifi AND breakfast AND cable_tv) AS all_three, count_if(wifi) AS wifi,
                 count_if(breakfast) AS breakfast, count_if(cable_tv) AS cable_tv
          FROM f
        )
        SELECT category, listings FROM (
          SELECT stack(4, 'all_three', all_three, 1, 'wifi', wifi, 2, 'breakfast', breakfast, 3,
                          'cable_tv', cable_tv, 4) AS (category, listings, position)
          FROM c
        ) ORDER BY position""",
}

DEFAULT_ARGS = {
    "price_by_type_country": {"minimum": 3, "limit": 15},
    "availability_by_market": {"minimum": 5},
    "most_reviewed_listings": {"min_rating": 80, "limit": 10},
    "flexible_policy_share": {"minimum": 3, "limit": 15},
    "superhost_portfolios": {"min_declared": 4, "limit": 20},
    "amenity_coverage": {},
}


def run_report_sql(listings: DataFrame, report: str, **args) -> DataFrame:
    """Run one report's SQL over ``listings`` registered as a temporary view."""
    spark = listings.sparkSession
    view = f"listings_{uuid.uuid4().hex}"
    listings.createOrReplaceTempView(view)
    params = {**DEFAULT_ARGS[report], **args}
    try:
        # The view is resolved when the query is analysed, so it can go at once.
        return spark.sql(REPORT_SQL[report].format(view=view), args=params)
    finally:
        spark.catalog.dropTempView(view)
