"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and packing.

Operators take DataFrames and the names of the columns to read. They alias those columns to internal names, so other
input columns cannot cause name collisions or affect the result. IDs are integers.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
