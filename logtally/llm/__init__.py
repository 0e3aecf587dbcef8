"""Text preprocessing for language model training: filtering, deduplication, scrubbing, mixing and packing.

Operators take DataFrames and specify their input columns. ``queries`` applies each to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with the tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
