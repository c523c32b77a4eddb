"""Incremental ingestion for PySpark: load feeds, files, databases and paginated APIs into keyed tables."""

import sys

from pyspark import cloudpickle

from tableferry.destination import Destination
from tableferry.specs import TableSpec

__all__ = ["Destination", "TableSpec"]

# Pickle the few Python helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
