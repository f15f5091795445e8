"""Entreposto: a retail data warehouse built with Spark DataFrames.

Loads online sales, store exports and product reviews into a fact constellation schema with
conformed dimensions and two fact tables, and builds reports on top of it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
