"""Histogram-based gradient-boosted regression trees, trained on the full dataset with Spark."""

import sys

from pyspark import cloudpickle

# Pickle these modules by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
