"""Hedging and trend research on daily fixed-income quotes, for many books at once, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
