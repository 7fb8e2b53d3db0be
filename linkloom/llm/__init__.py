"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator returns its input rows, including duplicates, with result columns
added. An input column with the same name as a result column is overwritten, other columns pass through
unchanged, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
