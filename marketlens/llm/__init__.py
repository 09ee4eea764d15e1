"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with their code, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
