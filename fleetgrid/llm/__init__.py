"""Preparation of text corpora for language-model training.

Functions of this package run inside Spark's Python workers.  They are shipped
with each job by value, so workers need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
