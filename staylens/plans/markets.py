"""Per-market reports over the listing collection.

Markets are compared exactly as stored: case and outer spaces make different
markets, and rows with a null or empty market are left out. All aggregations
are partial (map-side) first, so a market holding a large share of listings
never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.numeric import mean_half_up, percent_half_up
from staylens.functions.text import non_empty
from staylens.operators.lookup import join_small
from staylens.operators.quantiles import exact_median, rank_quantiles
from staylens.operators.topk import top_k_per_group
from staylens.plans.oracle_sql import mean2, pct2
from staylens.plans.reports import FLEXIBLE_POLICIES

def _market():
    return F.col("address.market")

# Words the keyword report looks for in listing descriptions by default.
DEFAULT_KEYWORDS = ("beach", "metro", "quiet", "playa")


def _with_market(listings: DataFrame) -> DataFrame:
    """Listings that have a non-null, non-empty market."""
    return listings.where(non_empty(_market()))


def market_summary(listings: DataFrame) -> DataFrame:
    """One overview row per market: size, pricing, availability, flexibility, superhosts, hosts."""
    rows = _with_market(listings).select(
        _market().alias("market"),
        "price",
        F.col("availability.availability_365").alias("availability_365"),
        F.lower("cancellation_policy").isin(*FLEXIBLE_POLICIES).alias("flexible"),
        (F.col("host.host_is_superhost") == F.lit(True)).alias("superhost"),
        F.col("host.host_id").alias("host_id"),
    )
    return rows.groupBy("market").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("price").alias("priced"),
        mean_half_up(F.col("price")).alias("avg_price"),
        mean_half_up(F.col("availability_365"), value_places=0).alias("avg_availability"),
        F.count_if(F.coalesce("flexible", F.lit(False))).alias("flexible"),
        F.count_if(F.coalesce("superhost", F.lit(False))).alias("superhost"),
        F.count_distinct("host_id").alias("hosts"),
    )


MARKET_SUMMARY_SQL = f"""
SELECT address.market AS market, count(*) AS listings, count(price) AS priced,
       {mean2('price')} AS avg_price,
       {mean2('availability.availability_365', 0)} AS avg_availability,
       count(*) FILTER (WHERE lower(cancellation_policy) IN ('flexible', 'super_lenient_60')) AS flexible,
       count(*) FILTER (WHERE host.host_is_superhost) AS superhost,
       count(DISTINCT host.host_id) AS hosts
FROM listings
WHERE address.market IS NOT NULL AND address.market <> ''
GROUP BY 1
"""


def price_by_market_room_type(listings: DataFrame, minimum: int = 3) -> DataFrame:
    """Count, exact mean, lowest and highest price per market and room type,
    for groups of at least ``minimum`` priced listings."""
    rows = _with_market(listings).where(non_empty(F.col("room_type")) & F.col("price").isNotNull())
    return (
        rows.groupBy(_market().alias("market"), "room_type")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            mean_half_up(F.col("price")).alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("listings") >= minimum)
    )


PRICE_BY_MARKET_ROOM_TYPE_SQL = f"""
SELECT address.market AS market, room_type, count(*) AS listings, {mean2('price')} AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM listings
WHERE address.market IS NOT NULL AND address.market <> '' AND room_type IS NOT NULL AND room_type <> ''
  AND price IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 3
"""


def policy_mix_by_market(listings: DataFrame) -> DataFrame:
    """Listings per lower-cased cancellation policy in each market, and the
    policy's share of the market's listings that state a policy. The share
    window runs over aggregated rows (one per market and policy)."""
    rows = _with_market(listings).where(F.col("cancellation_policy").isNotNull())
    counts = rows.groupBy(_market().alias("market"), F.lower("cancellation_policy").alias("policy")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    with_total = counts.withColumn("market_total", F.sum("listings").over(Window.partitionBy("market")))
    return with_total.select(
        "market", "policy", "listings", percent_half_up(F.col("listings"), F.col("market_total")).alias("pct_of_market")
    )


POLICY_MIX_BY_MARKET_SQL = f"""
WITH c AS (
  SELECT address.market AS market, lower(cancellation_policy) AS policy, count(*) AS listings
  FROM listings
  WHERE address.market IS NOT NULL AND address.market <> '' AND cancellation_policy IS NOT NULL
  GROUP BY 1, 2
)
SELECT market, policy, listings, {pct2('listings', 'sum(listings) OVER (PARTITION BY market)')} AS pct_of_market
FROM c
"""


def keyword_listings_by_market(listings: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Per market and keyword: listings whose lower-cased description contains
    the keyword, out of the market's listings with a description.

    All keywords are counted in one aggregation pass and then unpivoted, so a
    keyword with no mention still gives a row with 0.
    """
    desc = F.lower(F.col("description"))
    rows = _with_market(listings).select(_market().alias("market"), desc.alias("d"))
    aggs = [F.count("d").alias("of")]
    aliases = []
    for i, kw in enumerate(keywords):
        alias = f"k{i}"
        aliases.append((alias, kw))
        aggs.append(F.count_if(F.coalesce(F.col("d").contains(F.lit(kw)), F.lit(False))).alias(alias))
    wide = rows.groupBy("market").agg(*aggs)
    stacked = wide.select(
        "market",
        "of",
        F.explode(F.array(*[F.struct(F.lit(kw).alias("keyword"), F.col(a).alias("listings")) for a, kw in aliases])).alias("k"),
    )
    return stacked.select("market", F.col("k.keyword").alias("keyword"), F.col("k.listings").alias("listings"), "of")


KEYWORD_LISTINGS_BY_MARKET_SQL = """
WITH m AS (
  SELECT address.market AS market, lower(description) AS d FROM listings
  WHERE address.market IS NOT NULL AND address.market <> ''
), k AS (SELECT unnest(['beach', 'metro', 'quiet', 'playa']) AS keyword)
SELECT market, keyword, count(*) FILTER (WHERE contains(d, keyword)) AS listings, count(d) AS of
FROM m, k
GROUP BY market, keyword
"""


def _distinct_estimate(text: Column, lg_k: int) -> Column:
    """Estimated distinct values; the sketch leaves empty text out, so it is counted beside it."""
    empty = F.coalesce(F.max((text == "").cast("int")), F.lit(0))
    return (F.hll_sketch_estimate(F.hll_sketch_agg(text, lg_k)) + empty).cast("double")


def approx_market_cardinalities(listings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct hosts and distinct reviewers per market.

    HyperLogLog sketches with 2^``lg_k`` buckets (relative standard error about
    1.04 / 2^(lg_k/2), 0.8% by default) are built per task and merged, so a
    market costs a small sketch rather than a set of ids, and the estimate
    does not depend on row order or partitioning. Reviews are exploded once;
    the listing count comes from the first exploded row of each listing, so it
    stays exact.
    """
    rows = _with_market(listings).select(
        _market().alias("market"),
        F.col("host.host_id").alias("host_id"),
        F.posexplode_outer("reviews").alias("pos", "review"),
    )
    return rows.groupBy("market").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("listings"),
        _distinct_estimate(F.col("host_id"), lg_k).alias("hosts_est"),
        _distinct_estimate(F.col("review.reviewer_id"), lg_k).alias("reviewers_est"),
    )


def approx_price_quantiles_by_market(listings: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Median and 90th-percentile price per market, within a rank tolerance.

    Each value returned is one of the market's prices whose rank lies within
    ``tolerance`` of the quantile. Prices are first counted per market and
    value (a partial aggregation), so the work per market is its number of
    distinct prices, and tied prices are handled exactly rather than by a
    sketch that may overshoot a block of ties.
    """
    rows = _with_market(listings).where(F.col("price").isNotNull()).select(_market().alias("market"), "price")
    q = rank_quantiles(rows, ["market"], "price", {"p50": 0.5, "p90": 0.9}, tolerance)
    return q.select("market", F.col("count").alias("priced"), "p50", "p90")


def price_outliers_by_market(listings: DataFrame, factor: float = 3) -> DataFrame:
    """Listings priced above ``factor`` times the exact median price of their market.

    The median table has one row per market. It is materialised and counted
    before the join and broadcast when small, so the listing rows are never
    shuffled by market.
    """
    rows = _with_market(listings).where(F.col("price").isNotNull()).select(
        "_id", _market().alias("market"), "price"
    )
    medians = exact_median(rows, ["market"], "price", out="market_median").select(
        "market", F.col("market_median").cast("decimal(19,3)").alias("market_median")
    )
    joined = join_small(rows, medians, "market")
    return joined.where(F.col("price") > F.col("market_median") * F.lit(factor)).select(
        "_id", "market", "price", "market_median"
    )


PRICE_OUTLIERS_BY_MARKET_SQL = """
WITH p AS (
  SELECT _id, address.market AS market, price FROM listings
  WHERE address.market IS NOT NULL AND address.market <> '' AND price IS NOT NULL
), m AS (
  SELECT market, CAST(quantile_cont(price, 0.5) AS DECIMAL(19,3)) AS market_median FROM p GROUP BY market
)
SELECT _id, p.market, price, market_median FROM p JOIN m USING (market)
WHERE price > market_median * 3
"""


def top_reviewed_per_market(listings: DataFrame, k: int = 3) -> DataFrame:
    """The k listings with the most reviews in each market, ranked from 1; ties by key."""
    rows = _with_market(listings).where(F.col("number_of_reviews").isNotNull()).select(
        _market().alias("market"), "_id", "name", F.col("number_of_reviews").alias("reviews")
    )
    ranked = top_k_per_group(rows, ["market"], [F.desc("reviews"), F.asc("_id")], k, spread_col="_id")
    return ranked.select("market", F.col("rank").cast("int").alias("rank"), "_id", "name", "reviews")


TOP_REVIEWED_PER_MARKET_SQL = """
SELECT market, CAST(rank AS INTEGER) AS rank, _id, name, reviews FROM (
  SELECT address.market AS market, _id, name, number_of_reviews AS reviews,
         row_number() OVER (PARTITION BY address.market ORDER BY number_of_reviews DESC, _id) AS rank
  FROM listings
  WHERE address.market IS NOT NULL AND address.market <> '' AND number_of_reviews IS NOT NULL
) WHERE rank <= 3
"""


def listing_geo_grid(listings: DataFrame) -> DataFrame:
    """Listings, priced listings and mean price per one-degree cell of the coordinates
    (first element longitude, second latitude)."""
    coords = F.col("address.location.coordinates")
    rows = listings.select(
        coords.getItem(0).alias("lon"), coords.getItem(1).alias("lat"), "price"
    ).where(
        (F.size(coords) >= 2) & F.col("lon").isNotNull() & F.col("lat").isNotNull()
        & ~F.isnan("lon") & ~F.isnan("lat")
    )
    return rows.groupBy(
        F.floor("lon").cast("bigint").alias("lon_cell"), F.floor("lat").cast("bigint").alias("lat_cell")
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("price").alias("priced"),
        mean_half_up(F.col("price")).alias("avg_price"),
    )


LISTING_GEO_GRID_SQL = f"""
SELECT CAST(floor(address.location.coordinates[1]) AS BIGINT) AS lon_cell,
       CAST(floor(address.location.coordinates[2]) AS BIGINT) AS lat_cell,
       count(*) AS listings, count(price) AS priced, {mean2('price')} AS avg_price
FROM listings
WHERE len(address.location.coordinates) >= 2
  AND address.location.coordinates[1] IS NOT NULL AND address.location.coordinates[2] IS NOT NULL
GROUP BY 1, 2
"""


def market_components_by_shared_hosts(listings: DataFrame) -> DataFrame:
    """Clusters of markets linked by hosts operating in both; each market with
    its cluster's least market name and the cluster's size."""
    from staylens.operators.components import connected_components

    edges = _with_market(listings).where(F.col("host.host_id").isNotNull()).select(
        F.col("host.host_id").alias("host_id"), _market().alias("market")
    )
    labels = connected_components(edges, "host_id", "market")
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select("market", "component", "component_size")


MARKET_COMPONENTS_BY_SHARED_HOSTS_SQL = """
WITH RECURSIVE p AS (
  SELECT DISTINCT host.host_id AS h, address.market AS m FROM listings
  WHERE host.host_id IS NOT NULL AND address.market IS NOT NULL AND address.market <> ''
), e AS (SELECT DISTINCT a.m AS x, b.m AS y FROM p a JOIN p b USING (h)),
r(x, y) AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x),
c AS (SELECT x AS market, min(y) AS component FROM r GROUP BY 1)
SELECT market, component, count(*) OVER (PARTITION BY component) AS component_size FROM c
"""
