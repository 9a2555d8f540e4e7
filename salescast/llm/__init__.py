"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, followed by the thin
job ``(spark, base_dir)`` that applies it to a whole table.  Nothing else in the
library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
