"""A Spark data lake that turns JSON snapshots into clean market price bars and daily metrics."""

import sys

from pyspark import cloudpickle

# Pickle the package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
