"""Streaming and batch analytics for vehicle fleets, order feeds and text, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that helpers running in Python workers are serialized with their tasks, and executors
# don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
