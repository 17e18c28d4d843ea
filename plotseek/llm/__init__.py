"""Operators that prepare a text corpus for training language models.

Every operator takes and returns DataFrames. Unused columns are passed through, and output columns
overwrite input columns of the same name. ``jobs`` applies the operators to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
