"""Prepare text corpora for language model training: cleaning, deduplication, scoring and mixing.

Nothing else in the library depends on this package. See README.md in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's Python kernels by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
