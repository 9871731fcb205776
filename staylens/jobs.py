"""Job entry points: each takes a Spark session and the folder holding the input
tables, loads what it needs, and returns the result as a lazy DataFrame.

Jobs that write tables put them in a fresh folder under the session's shared
checkpoint folder and return what they read back or an audit row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import split as split_op
from staylens.plans import (
    amenity_reports,
    comparables,
    etl,
    exports,
    guest_reviews,
    history,
    hosts,
    labels,
    markets,
    offers,
    price_model,
    publishing,
    quality,
    report_sql,
    reports,
    review_reports,
    scrapes,
    star_schema,
)
from staylens.schema import dataset_schema
from staylens.session import fresh_folder
from staylens.sources import collection, published, tables
from staylens.sources.catalog_csv import read_catalog_csv, write_catalog_csv
from staylens.sources.extjson import decode_document, read_written_extjson, write_extjson
from staylens.sources.inferred_csv import read_inferred_csv, write_scalar_csv
from staylens.sources.published import unique_key_audit
from staylens.streaming import scrapes as streaming


# Listing reports.


def price_by_type_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average nightly price per property type and country; the 15 highest groups of at least 3 listings."""
    return reports.price_by_type_country(tables.listings(spark, tables_dir))


def availability_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average days available in the next year per market with at least 5 reporting listings."""
    return reports.availability_by_market(tables.listings(spark, tables_dir))


def most_reviewed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 listings with the most reviews among those rated above 80."""
    return reports.most_reviewed_listings(tables.listings(spark, tables_dir))


def flexible_policy_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets with the most flexible-cancellation listings and their share of all such listings."""
    return reports.flexible_policy_share(tables.listings(spark, tables_dir))


def superhost_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Superhosts declaring 4 or more listings, with their markets; the 20 largest."""
    return reports.superhost_portfolios(tables.listings(spark, tables_dir))


def amenity_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings offering wifi, breakfast, cable TV, and all three."""
    return reports.amenity_coverage(tables.listings(spark, tables_dir))


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per market: size, pricing, availability, flexibility, superhosts, hosts."""
    return markets.market_summary(tables.listings(spark, tables_dir))


def price_by_market_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, lowest and highest price per market and room type."""
    return markets.price_by_market_room_type(tables.listings(spark, tables_dir))


def policy_mix_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per cancellation policy in each market and the policy's share."""
    return markets.policy_mix_by_market(tables.listings(spark, tables_dir))


def keyword_listings_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market, listings whose description mentions each keyword."""
    return markets.keyword_listings_by_market(tables.listings(spark, tables_dir))


def approx_market_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hosts and reviewers per market, from mergeable sketches."""
    return markets.approx_market_cardinalities(tables.listings(spark, tables_dir))


def approx_price_quantiles_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile nightly price per market."""
    return markets.approx_price_quantiles_by_market(tables.listings(spark, tables_dir))


def price_outliers_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings priced above three times their market's median price."""
    return markets.price_outliers_by_market(tables.listings(spark, tables_dir))


def top_reviewed_per_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most-reviewed listings of each market, ranked."""
    return markets.top_reviewed_per_market(tables.listings(spark, tables_dir))


def listing_geo_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, priced listings and mean price per one-degree cell of the coordinates."""
    return markets.listing_geo_grid(tables.listings(spark, tables_dir))


def host_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts whose copies disagree on name, superhost flag or declared count."""
    return hosts.host_attribute_conflicts(tables.listings(spark, tables_dir))


def host_namesake_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host names shared by several host identities."""
    return hosts.host_namesake_groups(tables.listings(spark, tables_dir))


def host_portfolios_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host identity: listings, declared counts, names used, markets covered."""
    return hosts.host_portfolios_by_id(tables.listings(spark, tables_dir))


def amenity_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings offering each distinct amenity label, and their share."""
    return amenity_reports.amenity_frequency(tables.listings(spark, tables_dir))


def amenity_coverage_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wifi, breakfast and cable TV coverage per market."""
    return amenity_reports.amenity_coverage_by_market(tables.listings(spark, tables_dir))


def amenity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 amenity label pairs offered together by the most listings."""
    return amenity_reports.amenity_pairs(tables.listings(spark, tables_dir))


def review_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, reviewers and reviewed listings per market and month."""
    return review_reports.review_activity_by_month(tables.listings(spark, tables_dir))


def top_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 reviewers with the most reviews, with listings and markets reviewed."""
    return review_reports.top_reviewers(tables.listings(spark, tables_dir))


def review_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose stored review counter disagrees with their embedded reviews."""
    return review_reports.review_count_mismatch(tables.listings(spark, tables_dir))


def catalog_text_hazards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog values that break naive CSV handling, per field."""
    return quality.catalog_text_hazards(tables.listings(spark, tables_dir))


def listing_field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and empty values per top-level listing field."""
    return quality.listing_field_completeness(tables.listings(spark, tables_dir))


def stay_limit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per stored minimum-stay value, with the number it denotes."""
    return quality.stay_limit_profile(tables.listings(spark, tables_dir))


def dimension_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, host name (or N/A) and amenity count of the listing with the smallest key."""
    return quality.dimension_preview(tables.listings(spark, tables_dir))


def listing_flat_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per listing with the leaves the reports use."""
    return quality.listing_flat_view(tables.listings(spark, tables_dir))



# Export documents.


def export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows a load must set aside, with the reason."""
    return exports.export_quarantine(tables.export_docs(spark, tables_dir))


def export_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: documents, bad rows, numeric, distinct and repeated keys."""
    return exports.export_key_audit(tables.export_docs(spark, tables_dir))


def export_field_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file and top-level field: documents holding it and holding null."""
    return exports.export_field_presence(tables.export_docs(spark, tables_dir))


def decode_dimension_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyed dimension document of the export as typed, flat columns."""
    return exports.decode_dimension_docs(tables.export_docs(spark, tables_dir))


def decode_fact_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyed fact document of the export as typed columns."""
    return exports.decode_fact_docs(tables.export_docs(spark, tables_dir))


def export_snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file and field: matched documents that differ from the listings."""
    return exports.export_snapshot_drift(tables.export_docs(spark, tables_dir), tables.listings(spark, tables_dir))


# Captures.


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each capture at which a listing's price changed from its previous capture."""
    return scrapes.price_change_events(tables.listing_scrapes(spark, tables_dir))


def daily_price_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures, listings, mean price and availability per market and day."""
    return scrapes.daily_price_by_market(tables.listings(spark, tables_dir), tables.listing_scrapes(spark, tables_dir))


def scrape_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings named by captures but absent from the collection."""
    return scrapes.scrape_orphans(tables.listings(spark, tables_dir), tables.listing_scrapes(spark, tables_dir))


def scrape_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row validating a capture delivery: repeats, conflicts, late and unknown."""
    return scrapes.scrape_quality_audit(tables.listings(spark, tables_dir), tables.listing_scrapes(spark, tables_dir))


def listing_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market, listings with no information newer than 90 days before the newest."""
    return scrapes.listing_freshness(tables.listings(spark, tables_dir), tables.listing_scrapes(spark, tables_dir))


def price_by_type_country_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price-by-type-and-country report on prices after merging captures."""
    return scrapes.price_by_type_country_current(
        tables.listings(spark, tables_dir), tables.listing_scrapes(spark, tables_dir)
    )


# Jobs that write tables. Each writes into a fresh folder under the session's
# shared checkpoint folder and returns what it wrote, read back, or its audit.


def facts_scrape_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the collection's facts, merge the delivered captures into them,
    publish the merged table, and return it."""
    table = fresh_folder(spark, "facts")
    listings = tables.listings(spark, tables_dir)
    captures = scrapes.capture_versions(tables.listing_scrapes(spark, tables_dir))
    published.publish(scrapes.collection_versions(listings), table, unique_key_audit("_id"))
    current = published.read_published(spark, table)
    published.publish(scrapes.merge_versions(current, captures), table, unique_key_audit("_id"))
    return published.read_published(spark, table).select("_id", *scrapes.FACT_COLUMNS, "source", "scrape_id")


def host_dimension_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the host table (one row per host identity) and return it."""
    table = fresh_folder(spark, "hosts")
    published.publish(hosts.host_dimension(tables.listings(spark, tables_dir)), table, unique_key_audit("host_id"))
    return published.read_published(spark, table)


def reviews_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the review table (one row per embedded review) and return it."""
    table = fresh_folder(spark, "reviews")
    published.publish(review_reports.flatten_reviews(tables.listings(spark, tables_dir)), table)
    return published.read_published(spark, table)


def etl_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split every listing into catalog CSV and dimension and fact Extended JSON; counts per dataset."""
    return etl.etl_split(tables.listings(spark, tables_dir), fresh_folder(spark, "split"))


def split_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three datasets, read them back, and count records that changed."""
    return etl.split_roundtrip(tables.listings(spark, tables_dir), fresh_folder(spark, "roundtrip"))


def publish_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the dimension export (rejected rows quarantined), write the
    one-document preview of the new table, and return the audit row."""
    root = fresh_folder(spark, "dimensions")
    audit = publishing.publish_dimensions(tables.export_docs(spark, tables_dir), f"{root}/table", f"{root}/quarantine")
    publishing.preview_published(spark, f"{root}/table").write.parquet(f"{root}/preview")
    return audit


def publish_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the fact export (rejected rows quarantined) and return the audit row."""
    root = fresh_folder(spark, "facts")
    return publishing.publish_facts(tables.export_docs(spark, tables_dir), f"{root}/table", f"{root}/quarantine")


def report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the collection into its three files, publish the dimension file as
    a table, then load catalog CSV, fact JSON and the dimension table once and
    run all six reports over them."""
    root = fresh_folder(spark, "reports")
    etl.write_split(tables.listings(spark, tables_dir), f"{root}/split")
    loaded = etl.read_split(spark, f"{root}/split")
    published.publish(loaded["dimensions"], f"{root}/dimensions", unique_key_audit("_id"))
    frame = etl.load_for_reports(
        loaded["catalog"], loaded["facts"], published.read_published(spark, f"{root}/dimensions")
    )
    return etl.report_batch(frame, f"{root}/batch")


# Streaming jobs: read the capture table as a stream, run until all available
# input is processed, and return the resulting table.

SCRAPES_FILE = "listing_scrapes.parquet"


def _capture_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture table as a stream: its folder of part files, or the single file."""
    path = tables.table_path(tables_dir, "listing_scrapes")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return streaming.capture_stream(spark, path, "*.parquet")
    return streaming.capture_stream(spark, tables_dir, SCRAPES_FILE)


def scrape_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream captures and keep each listing's latest capture and capture count."""
    root = fresh_folder(spark, "stream-latest")
    stream = _capture_stream(spark, tables_dir)
    streaming.start_latest_capture(stream, f"{root}/updates", f"{root}/checkpoint")
    # Compact the update log into the current-state table and publish it.
    published.publish(streaming.latest_capture_table(spark, f"{root}/updates"), f"{root}/latest", unique_key_audit("_id"))
    return published.read_published(spark, f"{root}/latest")


def scrape_stream_market_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream captures and keep daily price and availability per market."""
    root = fresh_folder(spark, "stream-daily")
    stream = _capture_stream(spark, tables_dir)
    streaming.start_daily_market(stream, tables.listings(spark, tables_dir), f"{root}/table", f"{root}/checkpoint")
    return streaming.daily_market_table(spark, f"{root}/table")


def scrape_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream captures in arrival order; on-time and late captures per day."""
    root = fresh_folder(spark, "stream-late")
    stream = _capture_stream(spark, tables_dir)
    streaming.start_late_arrivals(stream, f"{root}/tables", f"{root}/checkpoint")
    return streaming.late_arrivals_table(spark, f"{root}/tables")


def nightly_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing with a suggested nightly price from a model of its attributes."""
    return price_model.nightly_price_model(tables.listings(spark, tables_dir))


def market_components_by_shared_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of markets linked by hosts operating in both."""
    return markets.market_components_by_shared_hosts(tables.listings(spark, tables_dir))


def capture_price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: captures, distinct prices, price changes and price spread."""
    return scrapes.capture_price_volatility(tables.listing_scrapes(spark, tables_dir))


def host_market_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host identity: markets covered, largest market share, concentration index."""
    return hosts.host_market_concentration(tables.listings(spark, tables_dir))


def amenity_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amenity labels that are spellings of one another, with the listings offering them."""
    return amenity_reports.amenity_label_variants(tables.listings(spark, tables_dir))


# Building blocks run over the listing tables: scans, sinks, refresh, loads.


def collection_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing document of the collection export."""
    return collection.read_collection(spark, tables.table_path(tables_dir, "listings"), "parquet")


def infer_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export documents of both files as one nested table with an inferred union schema."""
    return collection.infer_documents(tables.export_docs(spark, tables_dir), f"{fresh_folder(spark, 'documents')}/quarantine")


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalog as CSV and return its records and distinct keys, counted on the file."""
    path = f"{fresh_folder(spark, 'catalog')}/catalog"
    write_catalog_csv(split_op.split_catalog(tables.listings(spark, tables_dir)), path)
    return published.key_audit(read_catalog_csv(spark, path, dataset_schema("catalog")), "_id")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalog as CSV and scan it back with a declared schema; keys stay text."""
    path = f"{fresh_folder(spark, 'catalog')}/catalog"
    write_catalog_csv(split_op.split_catalog(tables.listings(spark, tables_dir)), path)
    return read_catalog_csv(spark, path, dataset_schema("catalog"))


def csv_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flat columns of all listings as CSV and load them as a table with the types found
    in the file; the type and the filled cells of each column."""
    root = fresh_folder(spark, "inferred")
    write_scalar_csv(tables.listings(spark, tables_dir), f"{root}/csv")
    table, report = read_inferred_csv(spark, f"{root}/csv", "_id")
    table.write.parquet(f"{root}/table")
    return report


def extjson_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact dataset as Extended JSON Lines and return it read back."""
    path = f"{fresh_folder(spark, 'facts')}/facts"
    write_extjson(split_op.split_facts(tables.listings(spark, tables_dir)), path)
    return read_written_extjson(spark, path, dataset_schema("facts"))


def extjson_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyed fact document of the export decoded into the nested fact schema."""
    rows = exports.kept_documents(tables.export_docs(spark, tables_dir), exports.FACTS_FILE)
    return rows.select("line_id", *decode_document(rows["v"], dataset_schema("facts")))


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the dimension table twice from the collection (the second run
    changes nothing) and return the second run's audit row."""
    table = fresh_folder(spark, "dimensions")
    dims = split_op.split_dimensions(tables.listings(spark, tables_dir))
    published.refresh(dims, table, "_id")
    return published.refresh(dims, table, "_id")


def publish_dimension_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the exported dimensions, then write only the listings that differ from the collection."""
    table = fresh_folder(spark, "dimensions")
    publishing.publish_flat_dimensions(tables.export_docs(spark, tables_dir), table)
    return publishing.publish_dimension_changes(tables.listings(spark, tables_dir), table)


def multi_source_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog CSV, fact JSON and the dimension table loaded and joined on the key."""
    root = fresh_folder(spark, "load")
    etl.write_split(tables.listings(spark, tables_dir), f"{root}/split")
    loaded = etl.read_split(spark, f"{root}/split")
    published.publish(loaded["dimensions"], f"{root}/dimensions", unique_key_audit("_id"))
    return split_op.reassemble(loaded["catalog"], loaded["facts"], published.read_published(spark, f"{root}/dimensions"))


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price-by-type-and-country report run as SQL over a temporary view."""
    return report_sql.run_report_sql(tables.listings(spark, tables_dir), "price_by_type_country")


def split_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog dataset of the split: key and descriptive scalars."""
    return split_op.split_catalog(tables.listings(spark, tables_dir))


def split_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension dataset of the split: key and static attributes."""
    return split_op.split_dimensions(tables.listings(spark, tables_dir))


def split_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact dataset of the split: key and changing facts."""
    return split_op.split_facts(tables.listings(spark, tables_dir))


def join_three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three split datasets joined back into one listing row per key."""
    parts = split_op.split(tables.listings(spark, tables_dir))
    return split_op.reassemble(parts["catalog"], parts["facts"], parts["dimensions"])


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the dimensions of the collection and compare the stored table with the collection."""
    table = fresh_folder(spark, "audited")
    listings = tables.listings(spark, tables_dir)
    found = []
    # The audit runs on what was written, before it goes live.
    published.publish(split_op.split_dimensions(listings), table, lambda stored: found.append(published.load_audit(listings, stored, "_id")))
    return found[0]


LOAD_AUDIT_SQL = """
SELECT count(*) AS source_records, count(*) AS stored_records, count(DISTINCT _id) AS stored_keys FROM listings
"""


def market_monthly_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and month: median captured price and its change from the previous month."""
    return scrapes.market_monthly_price_index(tables.listings(spark, tables_dir), tables.listing_scrapes(spark, tables_dir))


# Derived tables and comparisons.


def nearest_comparable_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's price beside the median price of the ten nearest of its room type."""
    return comparables.nearest_comparable_prices(tables.listings(spark, tables_dir))


def facts_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of a listing's facts with the period in which it held, as a published table."""
    return history.publish_history(tables.listings(spark, tables_dir), tables.listing_scrapes(spark, tables_dir), fresh_folder(spark, "history"))


def market_levels_by_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, price and availability of each market at the end of every month."""
    return history.market_levels_by_month_end(tables.listings(spark, tables_dir), tables.listing_scrapes(spark, tables_dir))


def star_schema_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write hosts, places, types and facts as a star schema; records and links of each table."""
    return star_schema.write_star_schema(tables.listings(spark, tables_dir), fresh_folder(spark, "star"))


def conform_listing_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all listings with one spelling of each market, country, policy and type label."""
    return labels.conform_listing_labels(tables.listings(spark, tables_dir), fresh_folder(spark, "conformed"))


def amenity_label_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each listing's amenities with one label for all spellings and translations."""
    return labels.amenity_label_normalization(tables.listings(spark, tables_dir), fresh_folder(spark, "amenities"))


def market_distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that set each market's guest reviews apart from all others."""
    return guest_reviews.market_distinctive_words(tables.listings(spark, tables_dir))


def guest_market_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often guests of one market wrote their next review in another."""
    return guest_reviews.guest_market_flows(tables.listings(spark, tables_dir))


def export_nested_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the exported documents at any depth, with the kinds of its values."""
    root = fresh_folder(spark, "documents")
    return exports.export_nested_schema(tables.export_docs(spark, tables_dir), f"{root}/table", f"{root}/quarantine")


def best_offers_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that no other of their market and room type beats on price, rating and capacity."""
    return offers.best_offers_by_market(tables.listings(spark, tables_dir))


def amenity_price_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What listings with each amenity cost, beside similar ones without it."""
    return offers.amenity_price_premium(tables.listings(spark, tables_dir))


def listing_text_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten listings that match each search phrase best."""
    return offers.listing_text_search(tables.listings(spark, tables_dir))
