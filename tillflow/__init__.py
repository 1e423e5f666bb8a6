"""tillflow: running revenue and buyer counts over retail till feeds, on Spark.

Shops stream transaction documents (JSON) over HTTP.  The library lands
them, reads them strictly, and keeps two keyed running aggregates: revenue
per product name and transaction counts per buyer sex, one update per input
row, in batch and in Structured Streaming alike.  Updates go to the console
and to a search index.
"""

__version__ = "0.1.0"
