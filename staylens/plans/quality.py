"""Data-quality profiles of the listing collection and small listing views.

Each profile is one aggregation pass over the table (many conditional counts
side by side), reshaped into rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators import split as split_op
from staylens.operators.split import reassemble
from staylens.schema import CATALOG_FIELDS

# Characters that count as outer whitespace in catalog text: space, tab, LF, CR.
OUTER_SPACE = (" ", "\t", "\n", "\r")


def _long_rows(wide: DataFrame, names: list[str], measures: list[str], label: str) -> DataFrame:
    """Turn columns ``<name>__<measure>`` of a one-row frame into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(label), *[F.col(f"{n}__{m}").alias(m) for m in measures]) for n in names
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def catalog_text_hazards(listings: DataFrame) -> DataFrame:
    """Per catalog text field: values with line breaks, quotes, commas, outer
    whitespace, non-ASCII characters, or no characters at all."""
    aggs = []
    for name in CATALOG_FIELDS:
        c = F.col(name)
        first, last = F.substring(c, 1, 1), F.substring(c, -1, 1)
        checks = {
            "line_breaks": c.contains("\n") | c.contains("\r"),
            "quotes": c.contains('"'),
            "commas": c.contains(","),
            "outer_space": first.isin(*OUTER_SPACE) | last.isin(*OUTER_SPACE),
            "non_ascii": c.rlike("[^\\x00-\\x7F]"),
            "empty": F.length(c) == 0,
        }
        aggs += [F.count_if(F.coalesce(v, F.lit(False))).alias(f"{name}__{k}") for k, v in checks.items()]
    wide = listings.agg(*aggs)
    measures = ["line_breaks", "quotes", "commas", "outer_space", "non_ascii", "empty"]
    return _long_rows(wide, CATALOG_FIELDS, measures, "field")


def _hazard_sql(field: str) -> str:
    return f"""SELECT '{field}' AS field,
  count(*) FILTER (WHERE contains({field}, chr(10)) OR contains({field}, chr(13))) AS line_breaks,
  count(*) FILTER (WHERE contains({field}, '"')) AS quotes,
  count(*) FILTER (WHERE contains({field}, ',')) AS commas,
  count(*) FILTER (WHERE left({field}, 1) IN (' ', chr(9), chr(10), chr(13)) OR right({field}, 1) IN (' ', chr(9), chr(10), chr(13))) AS outer_space,
  count(*) FILTER (WHERE regexp_matches({field}, '[^\\x00-\\x7F]')) AS non_ascii,
  count(*) FILTER (WHERE length({field}) = 0) AS empty
FROM listings"""


CATALOG_TEXT_HAZARDS_SQL = "\nUNION ALL\n".join(_hazard_sql(f) for f in CATALOG_FIELDS)


def listing_field_completeness(listings: DataFrame) -> DataFrame:
    """Per top-level field: rows, nulls, and empty values (text of length 0 or
    an array with no elements; other types are never empty)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in listings.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            # One field of the elements tells their number; the others are not read.
            c = c[f.dataType.elementType.fields[0].name]
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, T.StringType):
            empty = F.count_if(F.length(c) == 0)
        elif isinstance(f.dataType, T.ArrayType):
            empty = F.count_if(F.size(c) == 0)
        else:
            empty = F.lit(0).cast("bigint")
        aggs.append(empty.alias(f"{f.name}__empties"))
    wide = listings.agg(*aggs)
    structs = [
        F.struct(
            F.lit(n).alias("field"),
            F.col("__rows").alias("rows"),
            F.col(f"{n}__nulls").alias("nulls"),
            F.col(f"{n}__empties").alias("empties"),
        )
        for n in listings.columns
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def stay_limit_profile(listings: DataFrame) -> DataFrame:
    """Listings per stored minimum-stay value (null is its own row), with the
    whole number the value denotes when, stripped of outer spaces, it is only
    ASCII digits and fits in a bigint."""
    counts = listings.groupBy(F.col("minimum_nights").alias("raw")).agg(F.count(F.lit(1)).alias("listings"))
    trimmed = F.trim(F.col("raw"))
    nights = F.when(trimmed.rlike(r"\A[0-9]+\z"), F.expr("try_cast(trim(raw) AS BIGINT)"))
    return counts.select("raw", nights.alias("nights"), "listings")


STAY_LIMIT_PROFILE_SQL = """
SELECT minimum_nights AS raw,
       CASE WHEN regexp_full_match(trim(minimum_nights), '[0-9]+') THEN TRY_CAST(trim(minimum_nights) AS BIGINT) END AS nights,
       count(*) AS listings
FROM listings GROUP BY 1
"""


def dimension_preview(dimensions: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` documents with the smallest keys: key, host name (``N/A`` when
    missing) and the number of amenity elements (0 when missing)."""
    rows = dimensions.select(
        "_id",
        F.coalesce(F.col("host.host_name"), F.lit("N/A")).alias("host_name"),
        F.coalesce(F.array_size("amenities"), F.lit(0)).cast("int").alias("amenity_count"),
    )
    return rows.orderBy("_id").limit(n)


DIMENSION_PREVIEW_SQL = """
SELECT _id, coalesce(host.host_name, 'N/A') AS host_name, CAST(coalesce(len(amenities), 0) AS INTEGER) AS amenity_count
FROM listings ORDER BY _id LIMIT 1
"""


FLAT_COLUMNS = (
    "_id", "name", "property_type", "country", "market", "price", "availability_365", "number_of_reviews",
    "rating", "host_name", "is_superhost", "host_listings_count", "cancellation_policy", "amenities",
)


def _flatten(df: DataFrame) -> DataFrame:
    return df.select(
        "_id",
        "name",
        F.nullif(F.col("property_type"), F.lit("")).alias("property_type"),
        F.col("address.country").alias("country"),
        F.col("address.market").alias("market"),
        "price",
        F.col("availability.availability_365").alias("availability_365"),
        "number_of_reviews",
        F.col("review_scores.review_scores_rating").alias("rating"),
        F.col("host.host_name").alias("host_name"),
        F.col("host.host_is_superhost").alias("is_superhost"),
        F.col("host.host_listings_count").alias("host_listings_count"),
        "cancellation_policy",
        "amenities",
    )


def flat_view_of(catalog: DataFrame, facts: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Separately stored catalog, facts and dimensions joined on the key and
    flattened to the leaves the reports use; a listing missing from any of the
    three drops. An empty property type becomes null."""
    return _flatten(reassemble(catalog, facts, dimensions))


def listing_flat_view(listings: DataFrame) -> DataFrame:
    """The flat view of the listing collection.

    The three datasets of a split are vertical partitions of the same rows,
    one record per listing each, so joining them back is the identity: the
    view is one projection of the collection, with no shuffle. Use
    ``flat_view_of`` when the datasets are stored apart.
    """
    return _flatten(split_op.project_fields(listings, [c for c in listings.columns if c != "_id"]))


LISTING_FLAT_VIEW_SQL = """
SELECT _id, name, nullif(property_type, '') AS property_type, address.country AS country, address.market AS market,
       price, availability.availability_365 AS availability_365, number_of_reviews,
       review_scores.review_scores_rating AS rating, host.host_name AS host_name,
       host.host_is_superhost AS is_superhost, host.host_listings_count AS host_listings_count,
       cancellation_policy, amenities
FROM listings
"""
