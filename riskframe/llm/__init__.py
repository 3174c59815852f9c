"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Row-wise operators add columns to their input, overwriting existing columns of the same name.
They treat null text as empty, give identical results for duplicate rows, and return empty output for empty input.

This package is pickled by value into task closures, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
