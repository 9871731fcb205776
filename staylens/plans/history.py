"""The history of listing facts: every version with the period in which it held.

The stored table of versions keeps one row per listing and ``last_scraped``. Merging
captures into it is a partial aggregation that keeps the greatest version, so captures may
arrive in any order, in any batches and more than once. The history follows from it:
versions that repeat the values before them only lengthen a period.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import utc_month
from staylens.functions.numeric import round_half_up_ratio
from staylens.operators.sequence import with_previous
from staylens.plans.oracle_sql import mean2
from staylens.plans.scrapes import capture_versions, collection_versions, market_of_listings
from staylens.sources.published import publish, read_published

VALUES = ["price", "cleaning_fee", "accommodates", "number_of_reviews", "availability_365", "rating"]
_LAST = 1 << 62
_MONTH_MICROS = 30 * 86_400_000_000


def merge_fact_versions(stored: DataFrame, more: DataFrame, values: list[str] | None = None) -> DataFrame:
    """The greatest version of each listing at each ``last_scraped``, from both tables."""
    values = VALUES if values is None else values
    order = F.struct((F.col("source") == "capture").alias("captured"), "received_at", "scrape_id")
    record = F.struct(*values, "source", "received_at", "scrape_id")
    versions = stored.unionByName(more).groupBy("_id", "last_scraped").agg(F.max_by(record, order).alias("version"))
    return versions.select("_id", "last_scraped", "version.*")


def version_periods(versions: DataFrame) -> DataFrame:
    """(_id, valid_from, valid_to, values): a row for each change of a listing's facts.

    ``valid_to`` is null for the latest; a version without a time holds from the start.
    """
    stepped = with_previous(versions, "_id", [F.col("last_scraped")], VALUES, utc_month(F.col("last_scraped")))
    same = reduce(Column.__and__, (F.col(v).eqNullSafe(F.col(f"prev_{v}")) for v in VALUES))
    changes = stepped.where(~F.col("has_prev") | ~same).select("_id", F.col("last_scraped").alias("valid_from"), *VALUES)
    # Read backwards, the next change is the previous row.
    back = changes.withColumn("back", F.coalesce(-F.unix_micros("valid_from"), F.lit(_LAST)))
    ended = with_previous(back, "_id", [F.col("back")], ["valid_from"], F.floor(F.col("back") / _MONTH_MICROS))
    return ended.select("_id", "valid_from", F.col("prev_valid_from").alias("valid_to"), *VALUES)


def audit_periods(history: DataFrame) -> None:
    """Reject a history in which a listing has two rows from one time, or not just one open row."""
    starts = history.groupBy("_id", "valid_from").agg(F.count("*").alias("n")).where("n > 1")
    open_rows = history.groupBy("_id").agg(F.count_if(F.col("valid_to").isNull()).alias("n")).where("n <> 1")
    wrong = starts.select("_id").union(open_rows.select("_id")).first()
    if wrong is not None:
        raise ValueError(f"periods of listing {wrong[0]} overlap or do not end in one open row")


def publish_history(listings: DataFrame, scrapes: DataFrame, table_dir: str) -> DataFrame:
    """Write the history of all facts as a published table and return it."""
    versions = merge_fact_versions(collection_versions(listings), capture_versions(scrapes))
    publish(version_periods(versions), table_dir, audit_periods)
    return read_published(listings.sparkSession, table_dir)


FACTS_VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT _id, last_scraped, price, cleaning_fee, accommodates, number_of_reviews, availability.availability_365 AS availability_365,
         review_scores.review_scores_rating AS rating, 0 AS captured, NULL AS received_at, NULL AS scrape_id FROM listings
  UNION ALL
  SELECT _id, last_scraped, price, cleaning_fee, accommodates, number_of_reviews, availability.availability_365,
         review_scores.review_scores_rating, 1, received_at, scrape_id FROM (SELECT DISTINCT * FROM listing_scrapes)
), t AS (
  SELECT *, (price, cleaning_fee, accommodates, number_of_reviews, availability_365, rating) AS facts FROM v
  QUALIFY row_number() OVER (PARTITION BY _id, last_scraped ORDER BY captured DESC, received_at DESC, scrape_id DESC) = 1
), c AS (
  SELECT * FROM t
  WINDOW w AS (PARTITION BY _id ORDER BY last_scraped NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR facts IS DISTINCT FROM lag(facts) OVER w
)
SELECT _id, last_scraped AS valid_from, lead(last_scraped) OVER (PARTITION BY _id ORDER BY last_scraped NULLS FIRST) AS valid_to,
       price, cleaning_fee, accommodates, number_of_reviews, availability_365, rating
FROM c
"""


def market_levels_by_month_end(listings: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Listings, price and availability of each market as they stood at the end of every month.

    A listing's last facts of a month change its market's totals by the difference from
    those before; running sums of the changes give the levels, so no listing is repeated
    for the months in which nothing happened to it.
    """
    facts = ["price", "availability_365"]
    versions = merge_fact_versions(collection_versions(listings), capture_versions(scrapes), facts)
    dated = versions.join(market_of_listings(listings), "_id").withColumn("month", utc_month(F.col("last_scraped")))
    first, last = dated.agg(F.min("month"), F.max("month")).first()
    dated = dated.withColumn("month", F.coalesce("month", F.lit(first).cast("date")))
    state = F.struct(*facts)
    ends = dated.groupBy("market", "_id", "month").agg(F.max_by(state, F.struct("last_scraped")).alias("state")).select("market", "_id", "month", "state.*")
    stepped = with_previous(ends.where("month is not null"), "_id", [F.col("month")], facts, F.trunc("month", "year"))

    def change(now: Column, before: Column) -> Column:
        return F.sum(now - F.when(F.col("has_prev"), before).otherwise(0))

    totals = {"listings": F.sum(F.when(F.col("has_prev"), 0).otherwise(1))}
    for fact, scale in (("price", 100), ("availability_365", 1)):
        known, value = (lambda c: F.col(c).isNotNull().cast("bigint")), (lambda c: F.coalesce(F.col(c) * scale, F.lit(0)).cast("decimal(38,0)"))
        totals[f"n_{fact}"] = change(known(fact), known(f"prev_{fact}"))
        totals[f"sum_{fact}"] = change(value(fact), value(f"prev_{fact}"))
    changes = stepped.groupBy("market", "month").agg(*(c.alias(n) for n, c in totals.items()))
    # One row per market and month is left, so a market's rows are few.
    levels = changes.groupBy("market").agg(F.sort_array(F.collect_list(F.struct("month", *totals))).alias("changes"))
    months = F.sequence(F.col("changes")[0]["month"], F.lit(last).cast("date"), F.expr("interval 1 month"))
    every = levels.select("market", "changes", F.explode(months).alias("month"))
    past = F.filter("changes", lambda c: c["month"] <= F.col("month"))

    def level(name: str) -> Column:
        return F.aggregate(past, F.lit(0).cast("decimal(38,0)"), lambda total, c: (total + c[name]).cast("decimal(38,0)"))

    found = every.select("market", "month", *(level(n).alias(n) for n in totals))
    return found.select(
        "market", "month", F.col("listings").cast("bigint").alias("listings"), F.col("n_price").cast("bigint").alias("priced"),
        round_half_up_ratio(F.col("sum_price"), F.col("n_price") * 100).alias("avg_price"),
        round_half_up_ratio(F.col("sum_availability_365"), F.col("n_availability_365")).alias("avg_availability"),
    )


MARKET_LEVELS_BY_MONTH_END_SQL = f"""
WITH v AS (
  SELECT _id, last_scraped, price, availability.availability_365 AS a, 0 AS captured, NULL AS received_at, NULL AS scrape_id FROM listings
  UNION ALL
  SELECT _id, last_scraped, price, availability.availability_365, 1, received_at, scrape_id FROM (SELECT DISTINCT * FROM listing_scrapes)
), k AS (
  SELECT v.*, l.address.market AS market FROM v JOIN listings l USING (_id) WHERE l.address.market <> ''
), m AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(last_scraped)), max(last_scraped), INTERVAL 1 MONTH)) AS DATE) AS month FROM k
), s AS (
  SELECT month, market, price, a FROM m JOIN k ON last_scraped IS NULL OR last_scraped < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, _id ORDER BY last_scraped DESC NULLS LAST, captured DESC, received_at DESC, scrape_id DESC) = 1
)
SELECT market, month, count(*) AS listings, count(price) AS priced, {mean2('price')} AS avg_price, {mean2('a', 0)} AS avg_availability
FROM s GROUP BY 1, 2
"""
