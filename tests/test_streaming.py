"""Streaming capture jobs: results after a stop and restart equal the batch results."""

from __future__ import annotations

import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staylens.operators.latest import latest_per_key
from staylens.plans import scrapes
from staylens.sources.published import read_published
from staylens.sources.tables import listing_scrapes, listings
from staylens.streaming import scrapes as streaming
from staylens.streaming import sinks
from tests.conftest import assert_same_rows, duck_rows, rows_of


@pytest.fixture(scope="module")
def capture_files(sf001):
    """Capture files cut in arrival order, landed in two rounds."""
    import pyarrow as pa

    table = pq.read_table(os.path.join(sf001, "listing_scrapes.parquet")).sort_by(
        [("received_at", "ascending"), ("scrape_id", "ascending")]
    )
    pieces = 6
    n = table.num_rows
    bounds = [round(i * n / pieces) for i in range(pieces + 1)]
    parts = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(pieces)]
    # Resend every fifth capture of each piece in the following piece.
    resent = [parts[0]] + [
        pa.concat_tables([parts[i], parts[i - 1].take(list(range(0, parts[i - 1].num_rows, 5)))])
        for i in range(1, pieces)
    ]
    root = tempfile.mkdtemp(prefix="staylens-stream-")
    source = os.path.join(root, "source")
    os.makedirs(source)

    def land(indices):
        # Files land in arrival order; the file source takes them oldest first.
        for i in indices:
            path = os.path.join(source, f"piece-{i:02d}.parquet")
            pq.write_table(resent[i], path)
            os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))

    return root, source, land, pieces


def _run_in_two_parts(spark, capture_files, start, name):
    root, source, land, pieces = capture_files
    out = os.path.join(root, name)
    land(range(pieces // 2))
    stream = streaming.capture_stream(spark, source, "*.parquet", max_files_per_trigger=1)
    start(stream, out)
    land(range(pieces // 2, pieces))
    stream = streaming.capture_stream(spark, source, "*.parquet", max_files_per_trigger=1)
    start(stream, out)
    return out


def test_latest_capture_survives_restart(spark, sf001, capture_files):
    out = _run_in_two_parts(
        spark, capture_files,
        lambda s, o: streaming.start_latest_capture(s, f"{o}/table", f"{o}/checkpoint", compact_every=2), "latest")
    assert read_published(spark, f"{out}/table-compacted").agg(F.max("batch_id")).first()[0] > 0
    got = rows_of(streaming.latest_capture_table(spark, f"{out}/table"))
    caps = listing_scrapes(spark, sf001).dropDuplicates(["scrape_id"])
    want = latest_per_key(
        caps.select("*", F.col("availability.availability_365").alias("availability_365")),
        "_id", [F.col("last_scraped"), F.col("received_at"), F.col("scrape_id")],
        ["scrape_id", "last_scraped", "received_at", "price", "availability_365"],
    ).join(caps.groupBy("_id").agg(F.count(F.lit(1)).alias("captures")), "_id")
    assert_same_rows(got, rows_of(want))


def test_daily_market_survives_restart(spark, sf001, capture_files):
    l = listings(spark, sf001)
    out = _run_in_two_parts(
        spark, capture_files,
        lambda s, o: streaming.start_daily_market(s, l, f"{o}/table", f"{o}/checkpoint"), "daily")
    got = rows_of(streaming.daily_market_table(spark, f"{out}/table"))
    want = rows_of(scrapes.daily_price_by_market(l, listing_scrapes(spark, sf001)))
    assert_same_rows(got, want)


def test_late_arrivals_survive_restart(spark, sf001, capture_files):
    out = _run_in_two_parts(
        spark, capture_files,
        lambda s, o: streaming.start_late_arrivals(s, f"{o}/tables", f"{o}/checkpoint"), "late")
    got = rows_of(streaming.late_arrivals_table(spark, f"{out}/tables"))
    want = duck_rows(streaming.SCRAPE_LATE_ARRIVALS_SQL, sf001, ["listing_scrapes"])
    assert_same_rows(got, want)
    late_table = read_published(spark, f"{out}/tables/late")
    assert late_table.count() == sum(r[2] for r in got)
    assert late_table.where(~F.col("late")).count() == 0


def test_lateness_in_one_batch_matches_sql(spark, sf001):
    caps = listing_scrapes(spark, sf001).dropDuplicates(["scrape_id"])
    got = rows_of(streaming.late_arrivals_by_day(streaming.arrival_lateness(caps)))
    assert_same_rows(got, duck_rows(streaming.SCRAPE_LATE_ARRIVALS_SQL, sf001, ["listing_scrapes"]))


def test_stream_jobs_read_a_table_folder(spark, sf001):
    from staylens import jobs

    tdir = tempfile.mkdtemp(prefix="staylens-tables-")
    listing_scrapes(spark, sf001).repartition(3).write.parquet(os.path.join(tdir, "listing_scrapes.parquet"))
    listings(spark, sf001).write.parquet(os.path.join(tdir, "listings.parquet"))
    got = rows_of(jobs.scrape_stream_market_daily(spark, tdir))
    want = rows_of(scrapes.daily_price_by_market(listings(spark, sf001), listing_scrapes(spark, sf001)))
    assert_same_rows(got, want)
    latest = jobs.scrape_stream_latest(spark, tdir)
    assert latest.count() == listing_scrapes(spark, sf001).select("_id").distinct().count()


def test_results_do_not_depend_on_landing_order(spark, sf001):
    import random

    import pyarrow as pa

    table = pq.read_table(os.path.join(sf001, "listing_scrapes.parquet"))
    n = table.num_rows
    order = list(range(n))
    random.Random(9).shuffle(order)
    pieces = [table.take(order[i::5]) for i in range(5)]
    # The last piece also resends a few captures of the first.
    pieces[-1] = pa.concat_tables([pieces[-1], pieces[0].slice(0, 10)])
    root = tempfile.mkdtemp(prefix="staylens-shuffled-")
    source = os.path.join(root, "source")
    os.makedirs(source)
    for i, piece in enumerate(pieces):
        path = os.path.join(source, f"piece-{i}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    l = listings(spark, sf001)
    stream = streaming.capture_stream(spark, source, "*.parquet", max_files_per_trigger=2)
    streaming.start_daily_market(stream, l, f"{root}/daily", f"{root}/daily_ck")
    got = rows_of(streaming.daily_market_table(spark, f"{root}/daily"))
    assert_same_rows(got, rows_of(scrapes.daily_price_by_market(l, listing_scrapes(spark, sf001))))
    stream = streaming.capture_stream(spark, source, "*.parquet", max_files_per_trigger=2)
    streaming.start_latest_capture(stream, f"{root}/latest", f"{root}/latest_ck")
    latest = streaming.latest_capture_table(spark, f"{root}/latest")
    caps = listing_scrapes(spark, sf001).dropDuplicates(["scrape_id"])
    assert latest.count() == caps.select("_id").distinct().count()
    assert latest.agg(F.sum("captures")).first()[0] == caps.count()
    stream = streaming.capture_stream(spark, source, "*.parquet", max_files_per_trigger=2)
    streaming.start_late_arrivals(stream, f"{root}/late", f"{root}/late_ck")
    late = rows_of(streaming.late_arrivals_table(spark, f"{root}/late"))
    assert_same_rows(late, duck_rows(streaming.SCRAPE_LATE_ARRIVALS_SQL, sf001, ["listing_scrapes"]))


def test_compacting_an_update_log_changes_no_row(spark, tmp_path):
    log = f"{tmp_path}/log"
    write = sinks.update_log_writer(log, ["k"], compact_every=3)
    for batch in range(8):
        rows = [(k, batch) for k in range(10) if (k + batch) % 3 == 0 or k == batch]
        write(spark.createDataFrame(rows, "k int, n int"), batch)
        write(spark.createDataFrame(rows, "k int, n int"), batch)  # a replay after a failure
        want = {}
        for b in range(batch + 1):
            want |= {k: b for k in range(10) if (k + b) % 3 == 0 or k == b}
        assert dict(rows_of(sinks.current_rows(spark, log, ["k"]))) == want
    plan = sinks.current_rows(spark, log, ["k"])._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[.*batch_id#\d+ >= 5", plan)
