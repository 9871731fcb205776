"""Batch jobs over scraper captures of listing facts.

Captures arrive late and out of order, may be resent (an exact repeat keeps
its ``scrape_id``), and may name listings the collection does not hold. A
listing's versions are ordered by ``last_scraped``, then ``received_at``, then
``scrape_id``; the collection's own version of a listing ranks below any
capture taken at the same ``last_scraped``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.dates import utc_date, utc_month
from staylens.functions.numeric import mean_half_up, percent_half_up
from staylens.functions.text import non_empty
from staylens.operators.latest import latest_per_key
from staylens.operators.sequence import with_previous
from staylens.plans import reports
from staylens.session import cut_lineage

FACT_COLUMNS = [
    "last_scraped", "accommodates", "number_of_reviews", "price", "cleaning_fee", "availability_365", "rating",
]


def distinct_captures(scrapes: DataFrame, *columns: str | Column) -> DataFrame:
    """Id and ``columns`` of every capture, each resent capture counted once.

    Only these columns are read and shuffled: repeats share their ``scrape_id``.
    """
    return scrapes.select("scrape_id", *columns).dropDuplicates()


def capture_versions(scrapes: DataFrame) -> DataFrame:
    """Captures as fact versions of their listings; repeats stay, as a merge keeps one version anyway."""
    return scrapes.select(
        "_id",
        *[F.col(c) for c in ("last_scraped", "accommodates", "number_of_reviews", "price", "cleaning_fee")],
        F.col("availability.availability_365").alias("availability_365"),
        F.col("review_scores.review_scores_rating").alias("rating"),
        F.lit("capture").alias("source"),
        "scrape_id",
        "received_at",
    )


def collection_versions(listings: DataFrame) -> DataFrame:
    """The collection's current facts, one version per listing."""
    return listings.select(
        "_id",
        *[F.col(c) for c in ("last_scraped", "accommodates", "number_of_reviews", "price", "cleaning_fee")],
        F.col("availability.availability_365").alias("availability_365"),
        F.col("review_scores.review_scores_rating").alias("rating"),
        F.lit("collection").alias("source"),
        F.lit(None).cast("bigint").alias("scrape_id"),
        F.lit(None).cast("timestamp").alias("received_at"),
    )


def merge_versions(current: DataFrame, captures: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each key's greatest version among the current facts and new captures.

    The winning version replaces the whole record (its nulls overwrite). The
    merge is idempotent and order-free: merging the result with the same
    captures again, in any batches, gives the same table. ``columns`` narrows
    the fact columns carried through the merge (all by default), which keeps
    the shuffle small when a caller needs only some of them.
    """
    versions = current.unionByName(captures)
    order = [
        F.col("last_scraped").isNotNull(),
        F.col("last_scraped"),
        (F.col("source") == "capture"),
        F.col("received_at"),
        F.col("scrape_id"),
    ]
    keep = (columns if columns is not None else FACT_COLUMNS) + ["source", "scrape_id", "received_at"]
    return latest_per_key(versions, "_id", order, keep)


def upserted_facts(listings: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Current facts after merging the delivered captures (with their arrival time)."""
    return merge_versions(collection_versions(listings), capture_versions(scrapes))


def price_by_type_country_current(listings: DataFrame, scrapes: DataFrame) -> DataFrame:
    """The price-by-type-and-country report on prices after the merge; property
    type and country come from the collection, so captures of unknown listings drop."""
    prices = merge_versions(collection_versions(listings), capture_versions(scrapes), ["last_scraped", "price"]).select(
        "_id", "price"
    )
    attrs = listings.select("_id", "property_type", "address")
    return reports.price_by_type_country(attrs.join(prices, "_id"))


VERSION_ORDER = ("last_scraped", "received_at", "scrape_id")


def price_steps(scrapes: DataFrame) -> DataFrame:
    """Every distinct capture with the price of its listing's previous capture."""
    caps = distinct_captures(scrapes, "_id", "last_scraped", "received_at", "price")
    order = [F.col(c) for c in VERSION_ORDER]
    return with_previous(caps, "_id", order, ["price"], utc_month(F.col("last_scraped")))


def price_change_events(scrapes: DataFrame) -> DataFrame:
    """Each capture whose price differs from the listing's previous capture
    (a change between null and a value counts)."""
    steps = price_steps(scrapes)
    return steps.where(F.col("has_prev") & ~F.col("price").eqNullSafe(F.col("prev_price"))).select(
        "_id", "scrape_id", "last_scraped", F.col("prev_price").alias("old_price"), F.col("price").alias("new_price")
    )


PRICE_CHANGE_EVENTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM listing_scrapes),
o AS (
  SELECT _id, scrape_id, last_scraped, price,
         lag(price) OVER (PARTITION BY _id ORDER BY last_scraped, received_at, scrape_id) AS old_price,
         row_number() OVER (PARTITION BY _id ORDER BY last_scraped, received_at, scrape_id) AS n
  FROM c
)
SELECT _id, scrape_id, last_scraped, old_price, price AS new_price FROM o
WHERE n > 1 AND price IS DISTINCT FROM old_price
"""


def market_of_listings(listings: DataFrame) -> DataFrame:
    """(key, market) for listings with a non-null, non-empty market."""
    return listings.where(non_empty(F.col("address.market"))).select("_id", F.col("address.market").alias("market"))


def daily_price_by_market(listings: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Captures, distinct listings, mean price and mean availability per market
    and UTC day of ``last_scraped``; the market comes from the listing."""
    caps = distinct_captures(
        scrapes, "_id", "last_scraped", "price", F.col("availability.availability_365").alias("availability_365")
    )
    enriched = caps.join(market_of_listings(listings), "_id")
    return daily_market_levels(enriched)


def daily_market_levels(enriched: DataFrame) -> DataFrame:
    """The per-market, per-day aggregation shared by the batch and streaming jobs."""
    return enriched.groupBy("market", utc_date(F.col("last_scraped")).alias("day")).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct("_id").alias("listings"),
        mean_half_up(F.col("price")).alias("avg_price"),
        mean_half_up(F.col("availability_365"), value_places=0).alias("avg_availability"),
    )


DAILY_PRICE_BY_MARKET_SQL = """
WITH c AS (SELECT DISTINCT * FROM listing_scrapes),
e AS (SELECT c.*, l.address.market AS market FROM c JOIN listings l USING (_id)
      WHERE l.address.market IS NOT NULL AND l.address.market <> '')
SELECT market, CAST(last_scraped AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS captures,
       count(DISTINCT _id) AS listings,
       CASE WHEN count(price) = 0 THEN NULL ELSE
         CAST(sign(sum(price * 100)) * ((2 * abs(CAST(sum(price * 100) AS HUGEINT)) * 100 + count(price) * 100) // (2 * count(price) * 100)) AS DOUBLE) / 100.0 END AS avg_price,
       CASE WHEN count(availability.availability_365) = 0 THEN NULL ELSE
         CAST(sign(sum(availability.availability_365)) * ((2 * abs(CAST(sum(availability.availability_365) AS HUGEINT)) * 100 + count(availability.availability_365)) // (2 * count(availability.availability_365))) AS DOUBLE) / 100.0 END AS avg_availability
FROM e GROUP BY 1, 2
"""


def scrape_orphans(listings: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Keys named by captures that no listing has, with capture counts and times."""
    orphans = scrapes.join(listings.select("_id"), "_id", "left_anti")
    return orphans.groupBy("_id").agg(
        F.count_distinct("scrape_id").alias("captures"),
        F.min("received_at").alias("first_received"),
        F.max("last_scraped").alias("last_scraped"),
    )


SCRAPE_ORPHANS_SQL = """
SELECT _id, count(DISTINCT scrape_id) AS captures, min(received_at) AS first_received, max(last_scraped) AS last_scraped
FROM listing_scrapes s WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l._id = s._id)
GROUP BY 1
"""

def row_hash(rows: DataFrame) -> Column:
    """Hash of whole rows in which a null is a value like others; ``xxhash64`` alone passes over nulls."""

    def parts(value: Column, kind: T.DataType) -> list[Column]:
        below = [p for f in kind.fields for p in parts(value[f.name], f.dataType)] if isinstance(kind, T.StructType) else [value]
        return [value.isNull(), *below]

    return F.xxhash64(*(p for f in rows.schema for p in parts(F.col(f"`{f.name}`"), f.dataType)))


def scrape_quality_audit(listings: DataFrame, scrapes: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """One row validating a delivery: repeats, conflicting repeats, late
    arrivals, same-time conflicts and captures of unknown listings.

    The delivery is read once, into a row for each capture, listing and time. That
    table is kept, and all counts follow from it; only hashes of whole rows are shuffled.
    """
    late = F.col("received_at") > F.col("last_scraped") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    narrow = scrapes.select("scrape_id", "_id", "last_scraped", late.alias("late"), row_hash(scrapes).alias("content"))
    seen = cut_lineage(
        narrow.groupBy("scrape_id", "_id", "last_scraped").agg(
            F.count("*").alias("n"), F.bool_or("late").alias("late"), F.min("content").alias("low"), F.max("content").alias("high")
        )
    )
    captures = seen.join(listings.select("_id", F.lit(True).alias("known")), "_id", "left").groupBy("scrape_id").agg(
        F.sum("n").alias("n"), F.bool_or("late").alias("late"), F.bool_or(F.col("known").isNull()).alias("orphan"),
        (F.min("low") != F.max("high")).alias("conflicting"),
    )
    by_capture = captures.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count("*").alias("captures"), F.count_if("conflicting").alias("conflicting_ids"),
        F.count_if("late").alias("late"), F.count_if("orphan").alias("orphan_captures"),
    )
    same_time = seen.groupBy("_id", "last_scraped").agg(F.count("*").alias("n")).agg(F.count_if(F.col("n") > 1).alias("same_time_conflicts"))
    # Each side is one row with counts of its own; the greatest non-null value puts them together.
    counts = by_capture.unionByName(same_time, allowMissingColumns=True)
    both = counts.agg(*(F.max(c).alias(c) for c in counts.columns))
    return both.select(
        "rows", "captures", (F.col("rows") - F.col("captures")).alias("repeated_rows"), "conflicting_ids", "late",
        "same_time_conflicts", "orphan_captures",
    )


SCRAPE_QUALITY_AUDIT_SQL = """
SELECT count(*) AS rows, count(DISTINCT scrape_id) AS captures, count(*) - count(DISTINCT scrape_id) AS repeated_rows,
  (SELECT count(*) FROM (SELECT scrape_id FROM (SELECT DISTINCT * FROM listing_scrapes) GROUP BY 1 HAVING count(*) > 1)) AS conflicting_ids,
  count(DISTINCT scrape_id) FILTER (WHERE received_at > last_scraped + INTERVAL 24 HOURS) AS late,
  (SELECT count(*) FROM (SELECT _id, last_scraped FROM listing_scrapes GROUP BY 1, 2 HAVING count(DISTINCT scrape_id) > 1)) AS same_time_conflicts,
  count(DISTINCT scrape_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l._id = s._id)) AS orphan_captures
FROM listing_scrapes s
"""


def listing_freshness(listings: DataFrame, scrapes: DataFrame, days: int = 90) -> DataFrame:
    """Per market: listings, those with no information newer than the cutoff
    (``days`` before the newest ``last_scraped`` of both tables), and the newest time.

    The cutoff is one scalar over both tables, computed first; the rest is a
    join of per-listing capture maxima and one aggregation.
    """
    # The newest time travels as microseconds since the epoch, so no time zone
    # of the Python process can shift it.
    newest = (
        listings.select("last_scraped")
        .unionByName(scrapes.select("last_scraped"))
        .agg(F.unix_micros(F.max("last_scraped")))
        .first()[0]
    )
    per_listing = scrapes.groupBy("_id").agg(F.max("last_scraped").alias("captured"))
    rows = listings.where(non_empty(F.col("address.market"))).select(
        "_id", F.col("address.market").alias("market"), "last_scraped"
    ).join(per_listing, "_id", "left")
    latest = F.greatest(F.col("last_scraped"), F.col("captured"))
    if newest is None:
        cutoff = F.lit(None).cast("timestamp")
    else:
        cutoff = F.timestamp_micros(F.lit(newest)) - F.expr(f"INTERVAL {int(days)} DAYS")
    return rows.groupBy("market").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(latest.isNull() | (latest < cutoff)).alias("stale"),
        F.max(latest).alias("latest"),
    )


LISTING_FRESHNESS_SQL = """
WITH m AS (SELECT max(t) AS newest FROM (SELECT last_scraped AS t FROM listings UNION ALL SELECT last_scraped FROM listing_scrapes)),
c AS (SELECT _id, max(last_scraped) AS captured FROM listing_scrapes GROUP BY 1),
r AS (SELECT l.address.market AS market,
             CASE WHEN l.last_scraped IS NULL THEN c.captured WHEN c.captured IS NULL THEN l.last_scraped
                  ELSE greatest(l.last_scraped, c.captured) END AS latest
      FROM listings l LEFT JOIN c USING (_id)
      WHERE l.address.market IS NOT NULL AND l.address.market <> '')
SELECT market, count(*) AS listings,
       count(*) FILTER (WHERE latest IS NULL OR latest < (SELECT newest FROM m) - INTERVAL 90 DAYS) AS stale,
       max(latest) AS latest
FROM r GROUP BY 1
"""


FACTS_SCRAPE_UPSERT_SQL = """
WITH v AS (
  SELECT _id, last_scraped, accommodates, number_of_reviews, price, cleaning_fee,
         availability.availability_365 AS availability_365, review_scores.review_scores_rating AS rating,
         'collection' AS source, CAST(NULL AS BIGINT) AS scrape_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 0 AS src
  FROM listings
  UNION ALL
  SELECT DISTINCT _id, last_scraped, accommodates, number_of_reviews, price, cleaning_fee,
         availability.availability_365, review_scores.review_scores_rating, 'capture', scrape_id, received_at, 1
  FROM listing_scrapes
)
SELECT _id, last_scraped, accommodates, number_of_reviews, price, cleaning_fee, availability_365, rating, source, scrape_id
FROM v
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY last_scraped DESC NULLS LAST, src DESC,
                                  received_at DESC NULLS LAST, scrape_id DESC NULLS LAST) = 1
"""

PRICE_BY_TYPE_COUNTRY_CURRENT_SQL = """
WITH v AS (
  SELECT _id, last_scraped, price, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS received_at, CAST(NULL AS BIGINT) AS scrape_id
  FROM listings
  UNION ALL
  SELECT DISTINCT _id, last_scraped, price, 1, received_at, scrape_id FROM listing_scrapes
), p AS (
  SELECT _id, price FROM v
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY last_scraped DESC NULLS LAST, src DESC,
                                    received_at DESC NULLS LAST, scrape_id DESC NULLS LAST) = 1
)
SELECT l.property_type, l.address.country AS country, count(*) AS listings,
       CAST(sign(sum(p.price * 100)) * ((2 * abs(CAST(sum(p.price * 100) AS HUGEINT)) * 100 + count(p.price) * 100) // (2 * count(p.price) * 100)) AS DOUBLE) / 100.0 AS avg_price
FROM listings l JOIN p USING (_id)
WHERE l.property_type IS NOT NULL AND l.property_type <> '' AND l.address.country IS NOT NULL
  AND l.address.country <> '' AND p.price IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 3
ORDER BY avg_price DESC, property_type, country
LIMIT 15
"""


def capture_price_volatility(scrapes: DataFrame) -> DataFrame:
    """Per listing, from distinct captures: captures, priced captures, distinct
    prices, price changes between consecutive captures (null to value counts,
    null to null does not), lowest and highest price, and the spread between
    them as a percentage of the lowest (null when the lowest is null or 0).
    """
    steps = price_steps(scrapes)
    changed = F.col("has_prev") & ~F.col("price").eqNullSafe(F.col("prev_price"))
    per = steps.groupBy("_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count("price").alias("priced"),
        F.count_distinct("price").alias("distinct_prices"),
        F.count_if(changed).alias("changes"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    spread = F.when(
        F.col("min_price") > 0,
        percent_half_up(
            ((F.col("max_price") - F.col("min_price")) * 100).cast("decimal(38,0)"),
            (F.col("min_price") * 100).cast("decimal(38,0)"),
        ),
    )
    return per.select("*", spread.alias("spread_pct"))


CAPTURE_PRICE_VOLATILITY_SQL = """
WITH c AS (SELECT DISTINCT * FROM listing_scrapes),
s AS (
  SELECT _id, price,
         row_number() OVER w > 1 AS has_prev, lag(price) OVER w AS prev
  FROM c WINDOW w AS (PARTITION BY _id ORDER BY last_scraped, received_at, scrape_id)
), a AS (
  SELECT _id, count(*) AS captures, count(price) AS priced, count(DISTINCT price) AS distinct_prices,
         count(*) FILTER (WHERE has_prev AND price IS DISTINCT FROM prev) AS changes,
         min(price) AS min_price, max(price) AS max_price
  FROM s GROUP BY 1
)
SELECT *, CASE WHEN min_price > 0 THEN
  CAST((2 * CAST((max_price - min_price) * 100 AS HUGEINT) * 100 * 100 + CAST(min_price * 100 AS HUGEINT))
       // (2 * CAST(min_price * 100 AS HUGEINT)) AS DOUBLE) / 100.0 END AS spread_pct
FROM a
"""


def market_monthly_price_index(listings: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Per market and UTC month of ``last_scraped``: captures, priced captures,
    the exact median captured price, and its change in percent from the
    market's previous month with captures (null for a market's first month).

    Captures count once per repeat, take their market from the listing, and
    drop when the listing has none. Medians come from per-value counts, and the
    month-over-month step is a window over one row per market and month.
    """
    from staylens.operators.quantiles import exact_median

    caps = distinct_captures(scrapes, "_id", "last_scraped", "price").join(market_of_listings(listings), "_id")
    rows = caps.select("market", utc_month(F.col("last_scraped")).alias("month"), "price")
    counts = rows.groupBy("market", "month").agg(
        F.count(F.lit(1)).alias("captures"), F.count("price").alias("priced")
    )
    medians = exact_median(rows, ["market", "month"], "price", out="median_price").select(
        "market", "month", F.col("median_price").cast("decimal(19,3)").alias("median_price")
    )
    joined = counts.join(medians, ["market", "month"], "left")
    prev = F.lag("median_price").over(Window.partitionBy("market").orderBy("month"))
    with_prev = joined.withColumn("prev_median", prev)
    change = F.when(
        F.col("prev_median") > 0,
        percent_half_up(
            ((F.col("median_price") - F.col("prev_median")) * 1000).cast("decimal(38,0)"),
            (F.col("prev_median") * 1000).cast("decimal(38,0)"),
        ),
    )
    return with_prev.select("market", "month", "captures", "priced", "median_price", change.alias("change_pct"))


MARKET_MONTHLY_PRICE_INDEX_SQL = """
WITH c AS (SELECT DISTINCT * FROM listing_scrapes),
e AS (SELECT l.address.market AS market, CAST(date_trunc('month', c.last_scraped AT TIME ZONE 'UTC') AS DATE) AS month, c.price
      FROM c JOIN listings l USING (_id) WHERE l.address.market IS NOT NULL AND l.address.market <> ''),
m AS (SELECT market, month, count(*) AS captures, count(price) AS priced,
             CAST(quantile_cont(price, 0.5) AS DECIMAL(19,3)) AS median_price FROM e GROUP BY 1, 2),
p AS (SELECT *, lag(median_price) OVER (PARTITION BY market ORDER BY month) AS prev FROM m)
SELECT market, month, captures, priced, median_price,
       CASE WHEN prev > 0 THEN CAST(sign(median_price - prev) *
         ((2 * abs(CAST((median_price - prev) * 1000 AS HUGEINT)) * 10000 + CAST(prev * 1000 AS HUGEINT))
          // (2 * CAST(prev * 1000 AS HUGEINT))) AS DOUBLE) / 100.0 END AS change_pct
FROM p
"""
