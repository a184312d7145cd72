"""Likelihood-based estimators that Spark lacks, implemented in NumPy and run on executors.

Spark slices and partitions the series and handles all pre- and post-processing. The result for a series
is independent of the other series in the same task.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
