"""Operators that prepare text corpora and vectors for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame;
``fareline.llm.jobs`` binds them to the tables of one folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package reach the executors by value, so they need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
