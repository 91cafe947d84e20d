"""kestrel: event monitoring, streaming ETL and enrollment/exam analytics on Spark.

The library is a set of functions from DataFrames to DataFrames.  Building
blocks live in :mod:`kestrel.operators` and :mod:`kestrel.functions`, readers
and writers in :mod:`kestrel.sources`, the named analytics jobs in
:mod:`kestrel.plans` and their Structured Streaming forms in
:mod:`kestrel.streaming`.
"""

__version__ = "0.1.0"
