"""Refresh and analyse open datasets with Apache Spark.

The package is layered, and each layer depends only on those listed before it:

* ``functions``: column expressions.
* ``operators``: dataset-agnostic DataFrame transformations.
* ``sources``: tables, CSV files, paginated APIs and versioned output directories.
* ``plans``: named reports on river gauges, library loans, a text corpus and a lexicon.
* ``jobs`` and ``streaming``: batch and streaming jobs that write and publish datasets.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
