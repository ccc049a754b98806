"""Operators that turn a crawled text corpus into training data for language models.

Each module holds one operator with its own general interface and the ready-to-run job that
applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Python tasks travel with them, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
