"""Cupel transforms raw files and streams into bronze, silver and gold tables on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value so executors don't need Cupel installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
