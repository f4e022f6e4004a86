"""Forecasters and explainers. Fitting one returns a new, immutable model.

Some of them run NumPy inside tasks. That code travels with each task, so the library does not have to be
installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
