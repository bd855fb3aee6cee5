"""ticklake: crypto market-data analytics on Spark.

The library cleans live and historical price ticks into a partitioned Parquet
lake, computes technical indicators and time rollups for every coin at once,
ranks coins and flags large moves, scores the sentiment of forum posts and
settles order logs of many accounts into positions and profit and loss.

Every operator is a ``DataFrame -> DataFrame`` function; the modules in
:mod:`ticklake.plans` wire them into whole jobs over a folder of tables.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (grouped and mapped pandas steps) are
# shipped by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "schemas"]
