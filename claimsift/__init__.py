"""Rank medical claims by denial risk, for teams with limited review capacity."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that its UDFs are shipped with the tasks. Executors need NumPy,
# pandas and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
