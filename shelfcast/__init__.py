"""Retail demand and promotion planning on Spark, for all stores of a chain at once."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's code by value with each task, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
