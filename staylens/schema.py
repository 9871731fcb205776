"""Declared schemas of the listing document and of the three split datasets.

A listing is one nested record keyed by ``_id``. The split cuts it by column
into three vertical partitions that share only the key, so every join between
them is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "_id"

# Field lists of the three split datasets, in the order they are written.
CATALOG_FIELDS = ["listing_url", "name", "property_type", "room_type", "bed_type"]

DIMENSION_FIELDS = [
    "summary",
    "space",
    "description",
    "neighborhood_overview",
    "notes",
    "transit",
    "access",
    "interaction",
    "house_rules",
    "minimum_nights",
    "maximum_nights",
    "cancellation_policy",
    "amenities",
    "images",
    "host",
    "address",
]

FACT_FIELDS = [
    "last_scraped",
    "calendar_last_scraped",
    "first_review",
    "last_review",
    "accommodates",
    "bedrooms",
    "beds",
    "bathrooms",
    "number_of_reviews",
    "price",
    "security_deposit",
    "cleaning_fee",
    "extra_people",
    "guests_included",
    "availability",
    "review_scores",
    "reviews",
]

DATASETS = {
    "catalog": CATALOG_FIELDS,
    "dimensions": DIMENSION_FIELDS,
    "facts": FACT_FIELDS,
}

MONEY = T.DecimalType(18, 2)

_S = T.StringType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


IMAGES = _struct(
    ("thumbnail_url", _S), ("medium_url", _S), ("picture_url", _S), ("xl_picture_url", _S)
)

HOST = _struct(
    ("host_id", _S),
    ("host_url", _S),
    ("host_name", _S),
    ("host_location", _S),
    ("host_response_time", _S),
    ("host_is_superhost", _B),
    ("host_has_profile_pic", _B),
    ("host_identity_verified", _B),
    ("host_listings_count", _L),
    ("host_total_listings_count", _L),
    ("host_verifications", T.ArrayType(_S)),
)

LOCATION = _struct(
    ("type", _S), ("coordinates", T.ArrayType(T.DoubleType())), ("is_location_exact", _B)
)

ADDRESS = _struct(
    ("street", _S),
    ("suburb", _S),
    ("government_area", _S),
    ("market", _S),
    ("country", _S),
    ("country_code", _S),
    ("location", LOCATION),
)

AVAILABILITY = _struct(
    ("availability_30", _L), ("availability_60", _L), ("availability_90", _L), ("availability_365", _L)
)

REVIEW_SCORES = _struct(
    ("review_scores_accuracy", _L),
    ("review_scores_cleanliness", _L),
    ("review_scores_checkin", _L),
    ("review_scores_communication", _L),
    ("review_scores_location", _L),
    ("review_scores_value", _L),
    ("review_scores_rating", _L),
)

REVIEW = _struct(
    ("_id", _S),
    ("date", _TS),
    ("listing_id", _S),
    ("reviewer_id", _S),
    ("reviewer_name", _S),
    ("comments", _S),
)

_TEXT = [
    "listing_url", "name", "summary", "space", "description", "neighborhood_overview", "notes",
    "transit", "access", "interaction", "house_rules", "property_type", "room_type", "bed_type",
    "minimum_nights", "maximum_nights", "cancellation_policy",
]

LISTING = T.StructType(
    [T.StructField(KEY, _S, False)]
    + [T.StructField(n, _S, True) for n in _TEXT]
    + [T.StructField(n, _TS, True) for n in ("last_scraped", "calendar_last_scraped", "first_review", "last_review")]
    + [T.StructField(n, _L, True) for n in ("accommodates", "bedrooms", "beds", "number_of_reviews")]
    + [T.StructField(n, MONEY, True) for n in ("bathrooms", "price", "security_deposit", "cleaning_fee", "extra_people")]
    + [
        T.StructField("guests_included", _L, True),
        T.StructField("images", IMAGES, True),
        T.StructField("host", HOST, True),
        T.StructField("address", ADDRESS, True),
        T.StructField("availability", AVAILABILITY, True),
        T.StructField("review_scores", REVIEW_SCORES, True),
        T.StructField("amenities", T.ArrayType(_S), True),
        T.StructField("reviews", T.ArrayType(REVIEW), True),
    ]
)

SCRAPE = T.StructType(
    [
        T.StructField("scrape_id", _L, False),
        T.StructField(KEY, _S, False),
        T.StructField("received_at", _TS, False),
        T.StructField("last_scraped", _TS, False),
        T.StructField("calendar_last_scraped", _TS, True),
        T.StructField("accommodates", _L, True),
        T.StructField("number_of_reviews", _L, True),
        T.StructField("price", MONEY, True),
        T.StructField("cleaning_fee", MONEY, True),
        T.StructField("availability", AVAILABILITY, True),
        T.StructField("review_scores", _struct(("review_scores_rating", _L)), True),
    ]
)


def dataset_schema(dataset: str, listing: T.StructType = LISTING) -> T.StructType:
    """Schema of one split dataset, derived from a listing schema."""
    by_name = {f.name: f for f in LISTING.fields}
    by_name.update({f.name: f for f in listing.fields})
    fields = [T.StructField(KEY, _S, False)]
    for name in DATASETS[dataset]:
        f = by_name[name]
        fields.append(T.StructField(name, f.dataType, True))
    return T.StructType(fields)
