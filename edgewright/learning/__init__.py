"""Models for graph completion and pattern mining."""

import sys

from pyspark import cloudpickle

# Pickle the block training code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
