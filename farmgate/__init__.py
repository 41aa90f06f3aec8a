"""Farm price analytics on Spark: ETL from stored bulletin pages to a warehouse and reports."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers that run inside tasks by value, so executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
