"""Extract, split, write, read back and report: the batch jobs over the split datasets.

The split writes three datasets in their interchange formats: the catalog as
CSV with a header, dimensions and facts as Extended JSON Lines. From a
columnar source each dataset reads only its own columns, so the collection is
read once in total, and the three writes need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.split import reassemble, split
from staylens.plans import reports
from staylens.schema import KEY, LISTING, dataset_schema
from staylens.sources.catalog_csv import read_catalog_csv, write_catalog_csv
from staylens.sources.extjson import read_extjson, read_written_extjson, write_extjson

DATASET_ORDER = ("catalog", "dimensions", "facts")


def dataset_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{dataset}"


def write_split(listings: DataFrame, root: str) -> dict[str, str]:
    """Write catalog CSV and dimension and fact Extended JSON under ``root``."""
    parts = split(listings)
    paths = {name: dataset_path(root, name) for name in DATASET_ORDER}
    writers = {
        "catalog": lambda: write_catalog_csv(parts["catalog"], paths["catalog"]),
        "dimensions": lambda: write_extjson(parts["dimensions"], paths["dimensions"]),
        "facts": lambda: write_extjson(parts["facts"], paths["facts"]),
    }
    # The three writes are independent jobs; submitting them together lets the
    # scheduler overlap them. Any failure propagates.
    with ThreadPoolExecutor(max_workers=len(writers)) as pool:
        for future in [pool.submit(w) for w in writers.values()]:
            future.result()
    return paths


def read_split(spark: SparkSession, root: str, listing: T.StructType = LISTING) -> dict[str, DataFrame]:
    """Read the three datasets back with declared schemas; keys are always text."""
    return {
        "catalog": read_catalog_csv(spark, dataset_path(root, "catalog"), dataset_schema("catalog", listing)),
        "dimensions": read_written_extjson(spark, dataset_path(root, "dimensions"), dataset_schema("dimensions", listing)),
        "facts": read_written_extjson(spark, dataset_path(root, "facts"), dataset_schema("facts", listing)),
    }


def _key_counts(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("records"), F.count_distinct(KEY).alias("distinct_keys")).select(
        F.lit(name).alias("dataset"), "records", "distinct_keys"
    )


def etl_split(listings: DataFrame, root: str) -> DataFrame:
    """Split every listing into the three datasets, write them, and return per
    dataset the records written and their distinct keys, counted on the files."""
    write_split(listings, root)
    back = read_split(listings.sparkSession, root, listings.schema)
    frames = [_key_counts(name, back[name]) for name in DATASET_ORDER]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stage_collection(
    spark: SparkSession, path: str, fmt: str, staging: str, schema: T.StructType = LISTING
) -> DataFrame:
    """The collection as a columnar table the split can read once.

    A Parquet export is used as it is: each dataset of the split reads only
    its own columns. An Extended JSON Lines export is decoded against
    ``schema`` (any wrapper shape) in one pass and written as Parquet under
    ``staging`` first, so the three datasets do not parse the text three times.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt != "json":
        raise ValueError(f"unsupported collection format: {fmt}")
    read_extjson(spark, path, schema).write.mode("errorifexists").parquet(staging)
    return spark.read.parquet(staging)


def etl_split_from_collection(spark: SparkSession, path: str, fmt: str, root: str) -> DataFrame:
    """``etl_split`` over a collection export in Parquet or Extended JSON Lines."""
    return etl_split(stage_collection(spark, path, fmt, f"{root.rstrip('/')}/_collection"), f"{root.rstrip('/')}/split")


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _differing(written: DataFrame, read: DataFrame, empty_is_null: bool) -> DataFrame:
    """written, read and differing counts for one dataset, by a full outer join on the key."""
    fields = [c for c in written.columns if c != KEY]

    def norm(c: Column, dtype: T.DataType) -> Column:
        if empty_is_null and isinstance(dtype, T.StringType):
            return F.nullif(c, F.lit(""))
        return c

    types = {f.name: f.dataType for f in written.schema.fields}
    w = written.select(F.col(KEY).alias("__k"), F.lit(True).alias("__w"), *[F.col(c).alias(f"w_{c}") for c in fields])
    r = read.select(F.col(KEY).alias("__k"), F.lit(True).alias("__r"), *[F.col(c).alias(f"r_{c}") for c in fields])
    j = w.join(r, "__k", "full")
    equal = F.lit(True)
    for c in fields:
        equal = equal & _same(norm(F.col(f"w_{c}"), types[c]), norm(F.col(f"r_{c}"), types[c]))
    return j.agg(
        F.count_if(F.col("__w").isNotNull()).alias("written"),
        F.count_if(F.col("__r").isNotNull()).alias("read"),
        F.count_if(F.col("__r").isNotNull() & (F.col("__w").isNull() | ~equal)).alias("differing"),
    )


def split_roundtrip(listings: DataFrame, root: str) -> DataFrame:
    """Write the three datasets, read them back with declared schemas, and count
    the records that changed on the way (exact comparison of every field,
    nesting and array order included; in the catalog an empty string that comes
    back as null is not a change)."""
    write_split(listings, root)
    parts = split(listings)
    back = read_split(listings.sparkSession, root, listings.schema)
    out = None
    for name in DATASET_ORDER:
        counts = _differing(parts[name], back[name], empty_is_null=(name == "catalog")).select(
            F.lit(name).alias("dataset"), "written", "read", "differing"
        )
        out = counts if out is None else out.unionByName(counts)
    return out


# Columns the six reports read from a reassembled listing.
REPORT_COLUMNS = (
    "_id", "name", "property_type", "price", "number_of_reviews", "availability", "review_scores",
    "cancellation_policy", "amenities", "host", "address",
)


def load_for_reports(catalog: DataFrame, facts: DataFrame, dimensions: DataFrame) -> DataFrame:
    """The three datasets joined back on the key, narrowed to what the reports read."""
    joined = reassemble(catalog, facts, dimensions)
    return joined.select(*[c for c in REPORT_COLUMNS if c in joined.columns])


def report_batch(frame: DataFrame, root: str, which: Sequence[str] | None = None) -> DataFrame:
    """Run the chosen reports (all six by default) over one loaded frame, keep
    each report's rows, and return one row per report with its row count.

    The sources are loaded once: the joined frame is written as Parquet under
    ``root`` (a folder every executor reaches), and each report reads only its
    own columns from it. The rows of a report go to the folder
    ``report_path(root, name)`` and are counted there. A failing report fails
    the run.
    """
    spark = frame.sparkSession
    names = list(which) if which else list(reports.REPORTS)
    unknown = [n for n in names if n not in reports.REPORTS]
    if unknown:
        raise ValueError(f"unknown reports: {unknown}")
    loaded = f"{root.rstrip('/')}/loaded"
    frame.write.mode("errorifexists").parquet(loaded)
    shared = spark.read.parquet(loaded)
    counts = []
    for name in names:
        reports.REPORTS[name](shared).write.mode("errorifexists").parquet(report_path(root, name))
        counts.append((name, spark.read.parquet(report_path(root, name)).count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


def report_path(root: str, name: str) -> str:
    """Where ``report_batch`` keeps the rows of a report."""
    return f"{root.rstrip('/')}/reports/{name}"
