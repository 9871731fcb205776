"""Amenity reports: label frequencies, per-market keyword coverage and label pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.numeric import percent_half_up
from staylens.functions.text import non_empty
from staylens.operators.pairs import top_pairs
from staylens.plans.reports import amenity_flags


def _labelled(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("amenities").isNotNull() & (F.size("amenities") > 0))


def amenity_frequency(listings: DataFrame) -> DataFrame:
    """Listings offering each distinct label (compared exactly), and their share
    of the listings that list amenities.

    The share's denominator is one number over the whole table; it is computed
    first, as a single scalar, and the label counts are one partial
    aggregation over the exploded, de-duplicated labels.
    """
    base_rows = _labelled(listings)
    base = base_rows.agg(F.count(F.lit(1))).first()[0]
    labels = base_rows.select(
        F.explode(F.array_distinct(F.filter("amenities", lambda x: x.isNotNull()))).alias("amenity")
    )
    counts = labels.groupBy("amenity").agg(F.count(F.lit(1)).alias("listings"))
    return counts.select("amenity", "listings", percent_half_up(F.col("listings"), F.lit(base)).alias("pct"))


AMENITY_FREQUENCY_SQL = """
WITH b AS (SELECT _id, amenities FROM listings WHERE amenities IS NOT NULL AND len(amenities) > 0),
n AS (SELECT count(*) AS base FROM b),
e AS (SELECT DISTINCT _id, unnest(amenities) AS amenity FROM b)
SELECT amenity, count(*) AS listings,
       CAST((2 * CAST(count(*) AS HUGEINT) * 10000 + any_value(base)) // (2 * any_value(base)) AS DOUBLE) / 100.0 AS pct
FROM e, n WHERE amenity IS NOT NULL GROUP BY amenity
"""


def amenity_coverage_by_market(listings: DataFrame) -> DataFrame:
    """The wifi, breakfast and cable TV counts of the amenity report, per market."""
    flags = amenity_flags(listings).where(non_empty(F.col("market")))
    return flags.groupBy("market").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if("wifi").alias("wifi"),
        F.count_if("breakfast").alias("breakfast"),
        F.count_if("cable_tv").alias("cable_tv"),
        F.count_if(F.col("wifi") & F.col("breakfast") & F.col("cable_tv")).alias("all_three"),
    )


def amenity_pairs(listings: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` label pairs offered together by the most listings; ties by first
    then second label. Labels compare exactly; each listing counts a pair once."""
    sets = listings.select(
        F.array_sort(F.array_distinct(F.filter("amenities", lambda x: x.isNotNull()))).alias("labels")
    )
    return top_pairs(sets, "labels", k)


AMENITY_PAIRS_SQL = """
WITH s AS (SELECT _id, list_sort(list_distinct(list_filter(amenities, lambda x: x IS NOT NULL))) AS l FROM listings
           WHERE amenities IS NOT NULL),
e AS (SELECT _id, unnest(l) AS a FROM s)
SELECT x.a AS first, y.a AS second, count(*) AS listings
FROM e x JOIN e y ON x._id = y._id AND x.a < y.a
GROUP BY 1, 2
QUALIFY row_number() OVER (ORDER BY count(*) DESC, x.a, y.a) <= 50
"""


AMENITY_COVERAGE_BY_MARKET_SQL = """
WITH f AS (
  SELECT address.market AS market,
         len(list_filter(amenities, lambda x: x IS NOT NULL AND (contains(lower(x), 'wifi') OR contains(lower(x), 'internet')))) > 0 AS wifi,
         len(list_filter(amenities, lambda x: x IS NOT NULL AND contains(lower(x), 'breakfast'))) > 0 AS breakfast,
         len(list_filter(amenities, lambda x: x IS NOT NULL AND (contains(lower(x), 'tv') OR contains(lower(x), 'television') OR contains(lower(x), 'cable')))) > 0 AS cable_tv
  FROM listings
  WHERE amenities IS NOT NULL AND len(amenities) > 0 AND address.market IS NOT NULL AND address.market <> ''
)
SELECT market, count(*) AS listings, count(*) FILTER (WHERE wifi) AS wifi, count(*) FILTER (WHERE breakfast) AS breakfast,
       count(*) FILTER (WHERE cable_tv) AS cable_tv, count(*) FILTER (WHERE wifi AND breakfast AND cable_tv) AS all_three
FROM f GROUP BY 1
"""


def amenity_label_variants(listings: DataFrame) -> DataFrame:
    """Amenity labels that are spellings of one another: labels whose letters
    and digits, lower-cased, are the same (``WIFI``, ``Wifi``, ``Wi‑Fi`` with a
    non-ASCII hyphen). One row per such group with two or more spellings: the
    folded key, the spellings sorted by code point, and the listings offering
    any of them (each listing once).

    The folding (a Unicode regular expression) runs once per distinct label,
    not once per listing and label; the label-to-key table is joined back,
    broadcast when its checked size is small.
    """
    from staylens.operators.lookup import join_small

    labels = listings.select(
        "_id", F.explode(F.array_distinct(F.filter("amenities", lambda x: x.isNotNull()))).alias("label")
    )
    keys = labels.select("label").distinct().select(
        "label", F.lower(F.regexp_replace("label", r"[^\p{L}\p{N}]", "")).alias("key")
    ).where(F.col("key") != "")
    spelled = keys.groupBy("key").agg(F.sort_array(F.collect_set("label")).alias("spellings")).where(
        F.size("spellings") >= 2
    )
    variant_labels = keys.join(spelled.select("key"), "key")
    offered = join_small(labels, variant_labels, "label").groupBy("key").agg(F.count_distinct("_id").alias("listings"))
    return spelled.join(offered, "key").select(
        "key", F.size("spellings").cast("bigint").alias("variants"), "spellings", "listings"
    )


AMENITY_LABEL_VARIANTS_SQL = """
WITH e AS (SELECT DISTINCT _id, unnest(amenities) AS label FROM listings),
f AS (SELECT _id, label, lower(regexp_replace(label, '[^\\p{L}\\p{N}]', '', 'g')) AS key FROM e WHERE label IS NOT NULL)
SELECT key, count(DISTINCT label) AS variants, list_sort(list_distinct(list(label))) AS spellings,
       count(DISTINCT _id) AS listings
FROM f WHERE key <> '' GROUP BY 1 HAVING count(DISTINCT label) >= 2
"""
