"""Spark jobs that ingest, load, validate and analyse weather, station and sensor data."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
