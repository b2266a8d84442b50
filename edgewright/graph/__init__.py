"""Algorithms on the relation graph, implemented as DataFrame joins and aggregations."""

import sys

from pyspark import cloudpickle

# Pickle block-processing code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
