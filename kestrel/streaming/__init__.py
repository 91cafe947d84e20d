"""Structured Streaming forms of the monitoring jobs and the ETL.

Each stream keeps only what later rows may still need, in Spark's state, and goes
on from its checkpoint after any stop.

The functions that run inside tasks travel with the job, so executors need
pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
