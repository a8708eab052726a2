"""vitrine: Spark jobs for a retail product-classification workload.

The package cleans raw item feeds into bronze, silver and gold tables, scores
products, keeps prediction, scan, risk and tagging logs, measures model quality,
tracks weekly demand, searches similar products by embedding, and trains
classifiers with Spark ML. Every operator is a function from DataFrames to a
DataFrame built on Spark SQL, Spark ML and Structured Streaming.

Layout:
    functions/  column expressions (tiers, seeded hashes, exact rounding, vectors)
    sources/    readers for the raw feed folder, image folders, logs and fixtures
    sinks/      table writes (create-if-absent, replace, append) and CSV export
    operators/  DataFrame -> DataFrame transformations
    ml/         Spark ML models: forests, image classifier, embeddings
    streaming/  incremental jobs on Structured Streaming
    plans/      runnable jobs of (spark, root) over a folder of tables
"""

__version__ = "0.1.0"
