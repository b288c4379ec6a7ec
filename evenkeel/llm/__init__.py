"""Spark jobs that turn a raw corpus into training data for language models.

Unless documented otherwise, an operator preserves all input rows, including duplicates, and adds
its output columns, replacing any input columns with the same names. Null text is treated as an
empty string, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
