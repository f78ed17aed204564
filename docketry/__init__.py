"""Spark jobs that store, search and correct photographed paper delivery notes."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side Python helpers by value, so the
# package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
