"""Streaming jobs over fact captures.

Captures are read from a folder of Parquet files as they land. A resent
capture keeps its ``scrape_id`` and is dropped by a streaming de-duplication
whose state remembers every id (no watermark: a capture is never discarded
for arriving late). Results land in idempotent micro-batch sinks, and the
query checkpoint keeps offsets and state, so a stop and restart neither loses
nor double-counts a capture, and the final tables do not depend on how the
input was cut into batches.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.dates import utc_date
from staylens.functions.numeric import round_half_up_ratio
from staylens.plans.scrapes import market_of_listings
from staylens.session import cut_lineage
from staylens.sources.published import publish, read_published
from staylens.streaming.sinks import batch_writer, current_rows, read_batches, update_log_writer

#: Batches between compactions of an update log.
COMPACT_EVERY = 20


def capture_stream(
    spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Captures read as a stream from the Parquet files in ``folder`` matching ``file_glob``."""
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    return reader.schema(schema).parquet(folder)


def unique_captures(stream: DataFrame) -> DataFrame:
    """Each ``scrape_id`` once, whichever batch holds it."""
    return stream.dropDuplicates(["scrape_id"])


def state_partitions(spark: SparkSession) -> int:
    """Partitions for streaming state: twice the cluster's task slots.

    Adaptive execution does not resize streaming shuffles, and the number is
    fixed in the checkpoint at the first start, so it follows the cluster
    rather than the session's batch default.
    """
    return max(2, 2 * spark.sparkContext.defaultParallelism)


@contextmanager
def _shuffle_partitions(spark: SparkSession, n: int | None):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n or state_partitions(spark)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _run(spark: SparkSession, query_builder, checkpoint: str, trigger_once: bool, partitions: int | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    with _shuffle_partitions(spark, partitions):
        q = writer.start()
        if trigger_once:
            q.awaitTermination()
    return q


# --- latest capture per listing -------------------------------------------

LATEST_KEYS = ["_id"]


def latest_capture_updates(stream: DataFrame) -> DataFrame:
    """Per listing: distinct captures seen and the newest capture (by
    last_scraped, then received_at, then scrape_id), as a streaming aggregation."""
    caps = unique_captures(stream)
    newest = F.max_by(
        F.struct(
            "scrape_id",
            "last_scraped",
            "received_at",
            "price",
            F.col("availability.availability_365").alias("availability_365"),
        ),
        F.struct("last_scraped", "received_at", "scrape_id"),
    )
    return caps.groupBy("_id").agg(newest.alias("c"), F.count(F.lit(1)).alias("captures"))


def start_latest_capture(stream: DataFrame, table_dir: str, checkpoint: str, trigger_once: bool = True, compact_every: int = COMPACT_EVERY):
    """Run the latest-capture stream into an update log at ``table_dir``."""
    builder = latest_capture_updates(stream).writeStream.outputMode("update").foreachBatch(
        update_log_writer(table_dir, LATEST_KEYS, compact_every)
    )
    return _run(stream.sparkSession, builder, checkpoint, trigger_once)


def latest_capture_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current latest-capture table: one row per listing."""
    rows = current_rows(spark, table_dir, LATEST_KEYS)
    return rows.select(
        "_id",
        F.col("c.scrape_id").alias("scrape_id"),
        F.col("c.last_scraped").alias("last_scraped"),
        F.col("c.received_at").alias("received_at"),
        F.col("c.price").alias("price"),
        F.col("c.availability_365").alias("availability_365"),
        "captures",
    )


# --- daily price and availability per market -------------------------------

DAILY_KEYS = ["market", "day", "_id"]


def daily_market_updates(stream: DataFrame, listings: DataFrame) -> DataFrame:
    """Captures enriched with their listing's market (a stream-static join),
    summed per market, UTC day and listing as a streaming aggregation."""
    caps = unique_captures(stream).join(market_of_listings(listings), "_id")
    return caps.groupBy("market", utc_date(F.col("last_scraped")).alias("day"), "_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.sum((F.col("price") * 100).cast("decimal(38,0)")).alias("price_cents"),
        F.count("price").alias("priced"),
        F.sum(F.col("availability.availability_365").cast("decimal(38,0)")).alias("availability_sum"),
        F.count("availability.availability_365").alias("availability_n"),
    )


def start_daily_market(
    stream: DataFrame, listings: DataFrame, table_dir: str, checkpoint: str, trigger_once: bool = True, compact_every: int = COMPACT_EVERY
):
    builder = daily_market_updates(stream, listings).writeStream.outputMode("update").foreachBatch(
        update_log_writer(table_dir, DAILY_KEYS, compact_every)
    )
    return _run(stream.sparkSession, builder, checkpoint, trigger_once)


def daily_market_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current per-market, per-day levels from the update log."""
    rows = current_rows(spark, table_dir, DAILY_KEYS)
    per_day = rows.groupBy("market", "day").agg(
        F.sum("captures").alias("captures"),
        F.count(F.lit(1)).alias("listings"),
        F.sum("price_cents").alias("price_cents"),
        F.sum("priced").alias("priced"),
        F.sum("availability_sum").alias("availability_sum"),
        F.sum("availability_n").alias("availability_n"),
    )
    return per_day.select(
        "market",
        "day",
        "captures",
        "listings",
        round_half_up_ratio(F.col("price_cents"), F.col("priced") * 100).alias("avg_price"),
        round_half_up_ratio(F.col("availability_sum"), F.col("availability_n")).alias("avg_availability"),
    )


# --- late arrivals ------------------------------------------------------------

LATENESS_COLUMNS = ["scrape_id", "_id", "received_at", "last_scraped", "price"]


def arrival_lateness(captures: DataFrame, allowance_hours: int = 48) -> DataFrame:
    """Mark each capture late or on time in arrival order (received_at, then scrape_id).

    A capture is late when its ``last_scraped`` is more than the allowance
    before the greatest ``last_scraped`` of the captures that arrived before it.
    The running maximum is a parallel prefix: captures are cut into even slices
    of the arrival order, each slice takes the maximum of the slices before it
    (a table of one row per slice), and only rows of one slice share a window.
    Many captures with one arrival time are cut by their ids.
    """
    arrival = ["received_at", "scrape_id"]
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # Slices come from a sample, so they are stored: a recomputed slice could differ.
    rows = cut_lineage(captures.repartitionByRange(*arrival).withColumn("__slice", F.spark_partition_id()))
    slices = rows.groupBy("__slice").agg(F.max("last_scraped").alias("__newest"))
    earlier = slices.select("__slice", F.max("__newest").over(before.orderBy("__slice")).alias("__earlier"))
    within = F.max("last_scraped").over(before.partitionBy("__slice").orderBy(*arrival))
    marked = rows.withColumn("__within", within).join(earlier, "__slice")
    seen = F.greatest("__earlier", "__within")
    late = F.col("last_scraped") < seen - F.expr(f"INTERVAL {int(allowance_hours)} HOURS")
    return marked.withColumn("late", F.coalesce(late, F.lit(False))).drop("__slice", "__earlier", "__within")


def start_late_arrivals(stream: DataFrame, root: str, checkpoint: str, trigger_once: bool = True):
    """Store every capture once under ``root``, batch by batch, for ``late_arrivals_table``."""
    captures = unique_captures(stream).select(LATENESS_COLUMNS)
    builder = captures.writeStream.outputMode("append").foreachBatch(batch_writer(f"{root}/captures"))
    return _run(stream.sparkSession, builder, checkpoint, trigger_once)


def late_arrivals_by_day(marked: DataFrame) -> DataFrame:
    """Per UTC day of last_scraped: on-time and late captures, and the mean
    price of on-time captures (late ones never move it)."""
    on_time = ~F.col("late")
    return marked.groupBy(utc_date(F.col("last_scraped")).alias("day")).agg(
        F.count_if(on_time).alias("on_time"),
        F.count_if("late").alias("late"),
        round_half_up_ratio(
            F.sum(F.when(on_time, (F.col("price") * 100).cast("decimal(38,0)"))),
            F.count(F.when(on_time, F.col("price"))) * 100,
        ).alias("avg_price"),
    )


def late_arrivals_table(spark: SparkSession, root: str, allowance_hours: int = 48) -> DataFrame:
    """Levels per day over all stored captures; late ones are published in ``root``/late.

    Lateness follows ``received_at``, so neither the batches nor the order in
    which files landed change it.
    """
    marked = arrival_lateness(read_batches(spark, f"{root}/captures").select(LATENESS_COLUMNS), allowance_hours)
    publish(marked, f"{root}/marked")
    marked = read_published(spark, f"{root}/marked")
    publish(marked.where("late"), f"{root}/late")
    return late_arrivals_by_day(marked)


SCRAPE_LATE_ARRIVALS_SQL = """
WITH c AS (SELECT * FROM listing_scrapes QUALIFY row_number() OVER (PARTITION BY scrape_id ORDER BY received_at) = 1),
m AS (SELECT *, max(last_scraped) OVER (ORDER BY received_at, scrape_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM c),
k AS (SELECT *, coalesce(last_scraped < seen - INTERVAL 48 HOURS, false) AS late FROM m)
SELECT CAST(last_scraped AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE NOT late) AS on_time, count(*) FILTER (WHERE late) AS late,
       CASE WHEN count(price) FILTER (WHERE NOT late) = 0 THEN NULL ELSE
         CAST(((2 * CAST(sum(price * 100) FILTER (WHERE NOT late) AS HUGEINT) * 100 + count(price) FILTER (WHERE NOT late) * 100)
               // (2 * count(price) FILTER (WHERE NOT late) * 100)) AS DOUBLE) / 100.0 END AS avg_price
FROM k GROUP BY 1
"""
