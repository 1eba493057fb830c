"""Helpers that run in Python workers, one Arrow batch at a time.

They import nothing else from this library and are pickled by value with the tasks that call them, so the
library does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
