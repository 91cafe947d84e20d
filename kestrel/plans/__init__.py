"""The named analytics jobs.  Each takes ``(spark, tables_dir)`` plus its
parameters and returns a DataFrame; the DataFrame-level building blocks they
use live in :mod:`kestrel.operators` and :mod:`kestrel.functions`."""
