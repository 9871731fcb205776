"""Vertical split of listing documents and its inverse.

Each dataset keeps the key and a fixed list of top-level fields. Nested values
pass whole, and no row is dropped, so each dataset has exactly one record per
document. The split is three lazy projections of one scan; writing them needs
no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.schema import CATALOG_FIELDS, DATASETS, DIMENSION_FIELDS, FACT_FIELDS, KEY, LISTING


def normalize_key(df: DataFrame, key: str = KEY) -> Column:
    """The key as text; a document without a key fails the job."""
    k = F.col(key)
    return F.when(k.isNull(), F.raise_error(F.lit(f"document without {key}"))).otherwise(
        k.cast("string")
    ).alias(key)


def project_fields(
    df: DataFrame, fields: Sequence[str], key: str = KEY, declared: T.StructType = LISTING
) -> DataFrame:
    """Key plus the listed top-level fields that are present.

    A field missing from ``df`` becomes a typed null taken from ``declared``, so
    every dataset has a stable schema whatever the source held.
    """
    have = set(df.columns)
    by_name = {f.name: f.dataType for f in declared.fields}
    cols = [normalize_key(df, key)]
    for name in fields:
        if name in have:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast(by_name.get(name, T.StringType())).alias(name))
    return df.select(*cols)


def split_catalog(listings: DataFrame) -> DataFrame:
    """Key, URL, name, property type, room type and bed type.

    Empty text becomes null, as CSV cannot tell them apart: every storage
    format of the catalog then holds the same values.
    """
    catalog = project_fields(listings, CATALOG_FIELDS)
    texts = [f.name for f in catalog.schema.fields if f.name != KEY and isinstance(f.dataType, T.StringType)]
    return catalog.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in texts})


def split_dimensions(listings: DataFrame) -> DataFrame:
    """Key and the static attributes: prose, stay limits, policy, amenities, images, host, address."""
    return project_fields(listings, DIMENSION_FIELDS)


def split_facts(listings: DataFrame) -> DataFrame:
    """Key and the changing facts: dates, capacity, reviews, pricing, availability, scores."""
    return project_fields(listings, FACT_FIELDS)


def split(listings: DataFrame) -> dict[str, DataFrame]:
    """All three datasets of the split with every value unchanged, keyed by dataset name."""
    return {name: project_fields(listings, fields) for name, fields in DATASETS.items()}


def join_on_key(*frames: DataFrame, key: str = KEY) -> DataFrame:
    """Inner join of datasets on the key; a listing missing from any side drops.

    The datasets are vertical partitions of one record, so every join is 1:1
    and all sides grow together: no side is forced to broadcast, and Spark
    picks the strategy from the sizes it sees.
    """
    out = frames[0]
    for other in frames[1:]:
        out = out.join(other, on=key, how="inner")
    return out


def reassemble(catalog: DataFrame, facts: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Catalog, facts and dimensions joined back into one listing-shaped row."""
    return join_on_key(catalog, facts, dimensions)
