"""Blend several providers' power forecasts for a fleet of wind and solar farms, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value the few functions that run in Python workers, so executors need
# NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
