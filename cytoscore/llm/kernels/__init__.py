"""Executor-side kernels for the corpus operators. Each processes one bounded batch at a time.

These modules import nothing else from the library and are pickled by value with the tasks that
use them, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
