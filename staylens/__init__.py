"""staylens: Spark-native analytics for nested rental-listing documents.

The package splits listing documents into catalog, dimension and fact datasets,
moves them through CSV, Extended JSON and Parquet, publishes them with audited
full refreshes, merges scraper captures, and reports on prices, availability,
reviews, policies, hosts and amenities. Every operator is a function from
DataFrames to DataFrames; Spark plans and runs the work.
"""

__version__ = "0.1.0"
