"""Roomtide: hotel revenue analytics as Spark jobs.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, ``sources``
reads and writes tables, and ``plans`` and ``streaming`` compose them into runnable jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so that this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
