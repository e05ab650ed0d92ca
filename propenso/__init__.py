"""Customer propensity modelling on Spark: features, training, scoring and monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors need only NumPy and PyArrow
# installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
