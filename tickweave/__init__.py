"""tickweave: market-price feed jobs on Spark DataFrames and Structured Streaming.

The library decodes stock-quote and bitcoin spot-price topic dumps, sets
malformed messages aside, keeps a keyed trade table, computes windowed
averages, bars, samples and feed-quality reports, and runs the same
transformations on live streams.

Subpackages:

* ``sources``   -- declared schemas, topic and table readers, topic writers.
* ``functions`` -- column expressions: payload decoding and encoding, time parts.
* ``operators`` -- DataFrame -> DataFrame transformations (aggregates,
  sequences, as-of lookups, audits, sketches, models).
* ``streaming`` -- Structured Streaming jobs (averagers, persister, landers).
* ``plans``     -- named jobs that read a folder of tables and return a result.
"""

import sys as _sys

# Functions that run in Python workers (pandas scans, state updates) are
# shipped by value, so executors need pandas and pyarrow but not this package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__all__ = ["sources", "functions", "operators", "streaming", "plans"]
