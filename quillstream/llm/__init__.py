"""Operators that turn a document table into training data for language models.

Each module holds one operator with its own interface; ``jobs`` applies them
to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions with the job, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
