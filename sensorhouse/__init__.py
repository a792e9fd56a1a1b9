"""sensorhouse: a Spark-native medallion pipeline for sensor and device telemetry.

Raw readings land as JSON files. The bronze layer stores them as received, with load
lineage; the silver layer types, deduplicates, flags and scores them; the gold layer
aggregates them into daily and hourly metrics, device health scores, location summaries
and anomaly alerts. Around the pipeline sit data-quality checks, keyed upserts, table
upkeep jobs and Structured Streaming variants of ingestion and aggregation.

Every operator is a lazy function from DataFrame to DataFrame built from Spark's own
expressions, so Catalyst plans the whole chain and nothing runs on the driver.
"""

__version__ = "0.1.0"
