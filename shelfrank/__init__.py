"""Collaborative filtering for book ratings on Apache Spark.

`sources` reads and writes tables, `functions` provides column expressions and the array helpers
that run inside tasks, `operators` contains DataFrame transformations, and `plans` and `streaming`
compose them into batch and streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
