"""Operators that prepare text for training language models.

Each module holds one operator with a DataFrame interface, and beside it the
job that applies it to a whole table.  ``corpus_pipeline`` chains several.

The functions that run inside tasks travel with the job, so executors need
this package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
