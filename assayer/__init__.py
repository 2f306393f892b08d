"""Validation, drift detection, training and model tracking for tabular data on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
