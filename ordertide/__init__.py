"""ordertide: order analytics as Spark jobs.

Raw order records are cleaned, deduplicated and upserted into a silver table,
aggregated into gold reporting tables, enriched with the customer dimension,
checked for quality and kept tidy by upkeep jobs. Around that core sit text
guardrails for a sales assistant, document retrieval and evaluation, and
training-data preparation. Every operator is a function from DataFrames to
DataFrames built on the public DataFrame, SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"
