"""One small query per basic operation, over the listing tables.

Each function reads the tables itself and shows one building block of the
reports at work on whole tables: key normalisation, projection, nested
flattening, renaming, filters, joins, grouping, distinct counts, sets,
conditional counts, shares, sorts and limits, unions, named subqueries and
the scalar functions. They double as runnable references when composing new
reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.numeric import mean_half_up, percent_half_up, round_money
from staylens.functions.text import array_has_keyword, contains_any, default_missing, label_rank, non_empty
from staylens.operators import split as split_op
from staylens.plans import exports, report_sql
from staylens.plans.reports import FLEXIBLE_POLICIES, WIFI_WORDS, amenity_flags
from staylens.schema import MONEY
from staylens.sources import tables
from staylens.sources.extjson import decode_decimal

# Cancellation policies in the order a policy listing shows them, strictest last.
POLICY_ORDER = (
    "super_lenient_60",
    "flexible",
    "moderate",
    "strict",
    "strict_14_with_grace_period",
    "super_strict_30",
    "super_strict_60",
)


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.listings(spark, tables_dir)


def normalize_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing key as text; a missing key fails the query."""
    df = _listings(spark, tables_dir)
    return df.select(split_op.normalize_key(df))


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key plus listed top-level fields, nested values passed whole."""
    return split_op.project_fields(_listings(spark, tables_dir), ["name", "host", "reviews"])


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A narrow projection: key, name and price."""
    return _listings(spark, tables_dir).select("_id", "name", "price")


def flatten_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested leaves lifted to columns named after the leaf; a null parent gives null."""
    return _listings(spark, tables_dir).select(
        "_id",
        F.col("address.market").alias("market"),
        F.col("host.host_name").alias("host_name"),
        F.col("review_scores.review_scores_rating").alias("review_scores_rating"),
    )


def alias_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed outputs and a constant label column."""
    return _listings(spark, tables_dir).select(
        F.col("_id").alias("listing"), F.col("name").alias("title"), F.lit("listing").alias("kind")
    )


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with a market and a reported yearly availability."""
    return _listings(spark, tables_dir).where(
        F.col("address.market").isNotNull() & F.col("availability.availability_365").isNotNull()
    ).select("_id")


def filter_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose country is non-empty (a lone space passes)."""
    return _listings(spark, tables_dir).where(non_empty(F.col("address.country"))).select(
        "_id", F.col("address.country").alias("country")
    )


def filter_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold tests combined under three-valued logic: rated above 80 with
    at least 10 reviews, or priced at 500 or more."""
    df = _listings(spark, tables_dir)
    keep = ((F.col("review_scores.review_scores_rating") > 80) & (F.col("number_of_reviews") >= 10)) | (
        F.col("price") >= 500
    )
    return df.where(keep).select("_id", "number_of_reviews", "price")


def filter_in_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose cancellation policy, lower-cased, is a flexible one."""
    return _listings(spark, tables_dir).where(F.lower("cancellation_policy").isin(*FLEXIBLE_POLICIES)).select(
        "_id", "cancellation_policy"
    )


def filter_non_empty_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with at least one amenity."""
    return _listings(spark, tables_dir).where(F.size("amenities") > 0).select("_id")


def join_two_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts and dimensions of the split joined on the key (one key column out)."""
    parts = split_op.split(_listings(spark, tables_dir))
    return split_op.join_on_key(parts["facts"].select("_id", "availability"), parts["dimensions"].select("_id", "address"))


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per market (null market is its own group)."""
    return _listings(spark, tables_dir).groupBy(F.col("address.market").alias("market")).agg(
        F.count(F.lit(1)).alias("listings")
    )


def group_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean price per market, rounded half up to 2 places."""
    return _listings(spark, tables_dir).groupBy(F.col("address.market").alias("market")).agg(
        mean_half_up(F.col("price")).alias("avg_price")
    )


def having_min_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property types with at least 5 listings."""
    counts = _listings(spark, tables_dir).groupBy("property_type").agg(F.count(F.lit(1)).alias("listings"))
    return counts.where(F.col("listings") >= 5)


def count_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hosts per market and room type (nulls ignored)."""
    return _listings(spark, tables_dir).groupBy(
        F.col("address.market").alias("market"), "room_type"
    ).agg(F.count_distinct("host.host_id").alias("hosts"))


def collect_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets of each host identity, as a sorted set (nulls left out)."""
    return _listings(spark, tables_dir).where(F.col("host.host_id").isNotNull()).groupBy(
        F.col("host.host_id").alias("host_id")
    ).agg(F.sort_array(F.collect_set("address.market")).alias("markets"))


def conditional_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table counts under several conditions in one pass; 0 when none match."""
    df = _listings(spark, tables_dir)
    return df.agg(
        F.count_if(F.col("price").isNull()).alias("unpriced"),
        F.count_if(F.col("host.host_is_superhost") == F.lit(True)).alias("superhost"),
        F.count_if(F.size("amenities") > 0).alias("with_amenities"),
        F.count_if(F.col("review_scores.review_scores_rating") > 90).alias("rated_above_90"),
    )


def share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each room type's listings as a percentage of all listings; the total is
    a window over the aggregated rows."""
    counts = _listings(spark, tables_dir).groupBy("room_type").agg(F.count(F.lit(1)).alias("listings"))
    with_total = counts.withColumn("total", F.sum("listings").over(Window.partitionBy()))
    return with_total.select("room_type", "listings", percent_half_up(F.col("listings"), F.col("total")).alias("pct"))


def sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets by listing count, largest first (a full sort), ties by market."""
    counts = _listings(spark, tables_dir).groupBy(F.col("address.market").alias("market")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    return counts.orderBy(F.desc("listings"), F.asc_nulls_last("market"))


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 highest-priced listings, ties by key."""
    return _listings(spark, tables_dir).where(F.col("price").isNotNull()).select("_id", "price").orderBy(
        F.desc("price"), "_id"
    ).limit(10)


def top_k_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 listings by review count descending, then name and key ascending."""
    return _listings(spark, tables_dir).where(F.col("number_of_reviews").isNotNull()).select(
        "_id", "name", "number_of_reviews"
    ).orderBy(F.desc("number_of_reviews"), F.asc_nulls_last("name"), "_id").limit(20)


def sort_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per lower-cased cancellation policy, in a fixed policy order;
    unknown policies last, by name."""
    counts = _listings(spark, tables_dir).groupBy(F.lower("cancellation_policy").alias("policy")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    return counts.orderBy(F.asc_nulls_last(label_rank(F.col("policy"), POLICY_ORDER)), F.asc_nulls_last("policy"))


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled listing keys with wifi and with breakfast stacked, duplicates kept."""
    flags = amenity_flags(_listings(spark, tables_dir))
    wifi = flags.where("wifi").select(F.lit("wifi").alias("category"), "_id")
    breakfast = flags.where("breakfast").select(F.lit("breakfast").alias("category"), "_id")
    return wifi.unionByName(breakfast)


def named_subquery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flexible-policy share report, written with a named subquery in SQL."""
    return report_sql.run_report_sql(_listings(spark, tables_dir), "flexible_policy_share")


def unwrap_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices of the fact export decoded from their wrappers (null when not a plain number)."""
    rows = exports.kept_documents(tables.export_docs(spark, tables_dir), exports.FACTS_FILE)
    price = F.try_variant_get(F.col("v"), '$["price"]', "variant")
    return rows.select("line_id", decode_decimal(price, MONEY).alias("price"))


def round_half_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices rounded to one place, halves away from zero."""
    return _listings(spark, tables_dir).select("_id", round_money(F.col("price"), 1).alias("price_1dp"))


def percent_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market, the percentage of listings that state a price."""
    counts = _listings(spark, tables_dir).groupBy(F.col("address.market").alias("market")).agg(
        F.count("price").alias("priced"), F.count(F.lit(1)).alias("listings")
    )
    return counts.select("market", percent_half_up(F.col("priced"), F.col("listings")).alias("pct_priced"))


def lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per lower-cased room type."""
    return _listings(spark, tables_dir).groupBy(F.lower("room_type").alias("room_type")).agg(
        F.count(F.lit(1)).alias("listings")
    )


def contains_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose lower-cased summary holds "beach", "mar" or "sea", also inside words such as "market"."""
    df = _listings(spark, tables_dir)
    return df.where(F.coalesce(contains_any(F.lower("summary"), ["beach", "mar", "sea"]), F.lit(False))).select("_id")


def array_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether some amenity of each listing mentions wifi (false for none)."""
    return _listings(spark, tables_dir).select("_id", array_has_keyword(F.col("amenities"), WIFI_WORDS).alias("wifi"))


def array_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of amenity elements per listing (null when the list is missing)."""
    return _listings(spark, tables_dir).select("_id", F.array_size("amenities").alias("amenities"))


def keyword_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wifi, breakfast and cable TV flags of every listing with amenities."""
    return amenity_flags(_listings(spark, tables_dir)).drop("market")


def label_rank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's cancellation policy with its position in the fixed policy order."""
    return _listings(spark, tables_dir).select(
        "_id", "cancellation_policy", label_rank(F.lower("cancellation_policy"), POLICY_ORDER).alias("position")
    )


def default_missing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host name with ``N/A`` for a missing one, and amenities with an empty list for missing."""
    return _listings(spark, tables_dir).select(
        "_id",
        default_missing(F.col("host.host_name"), "N/A").alias("host_name"),
        F.coalesce(F.col("amenities"), F.array().cast("array<string>")).alias("amenities"),
    )


GROUP_COUNT_SQL = "SELECT address.market AS market, count(*) AS listings FROM listings GROUP BY 1"

HAVING_MIN_COUNT_SQL = "SELECT property_type, count(*) AS listings FROM listings GROUP BY 1 HAVING count(*) >= 5"

COUNT_DISTINCT_SQL = """
SELECT address.market AS market, room_type, count(DISTINCT host.host_id) AS hosts FROM listings GROUP BY 1, 2
"""

CONDITIONAL_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE price IS NULL) AS unpriced,
       count(*) FILTER (WHERE host.host_is_superhost) AS superhost,
       count(*) FILTER (WHERE len(amenities) > 0) AS with_amenities,
       count(*) FILTER (WHERE review_scores.review_scores_rating > 90) AS rated_above_90
FROM listings
"""

TOP_K_SQL = """
SELECT _id, price FROM listings WHERE price IS NOT NULL
QUALIFY row_number() OVER (ORDER BY price DESC, _id) <= 10
"""

LOWERCASE_SQL = "SELECT lower(room_type) AS room_type, count(*) AS listings FROM listings GROUP BY 1"

ARRAY_SIZE_SQL = "SELECT _id, CAST(len(amenities) AS INTEGER) AS amenities FROM listings"

FILTER_IN_CI_SQL = """
SELECT _id, cancellation_policy FROM listings
WHERE lower(cancellation_policy) IN ('flexible', 'super_lenient_60')
"""

SELECT_COLUMNS_SQL = "SELECT _id, name, price FROM listings"
