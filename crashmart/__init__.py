"""A road-accident warehouse on Spark: ingestion, a star schema, audits, reports and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so executors don't need this
# package on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
