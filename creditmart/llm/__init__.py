"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``jobs`` holds the named jobs over a folder of tables. Nothing
else in the package imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors with their tasks, so only the driver needs
# the package on its path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
