"""The NumPy arithmetic that runs inside tasks, on one bounded batch of rows at a time.

These modules import nothing else from the library and travel with the tasks that use them, so
executors need NumPy and PyArrow but no installation of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
