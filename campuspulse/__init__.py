"""Spark jobs for the data work behind classroom survey deployments.

Students belong to classes, classes are given campaigns (XML survey definitions), and phones upload survey responses.
The package turns that data into participation reports, retention decisions, definition audits, bulk provisioning
rows, account-sync changes and recovery dumps. Every operator is a function from DataFrames to DataFrames, planned by
Catalyst; only the modules in ``sources`` touch storage.

Subpackages:

* ``sources``   -- table scans with fixed schemas, file inputs (rosters, class lists, definitions, dumps) and sinks.
* ``functions`` -- column expressions shared by the operators (LIKE/regex rules, rounding, padding, CSV and dump text).
* ``operators`` -- the single-purpose operators: filters, joins, aggregates, set logic, XML checks, provisioning.
* ``plans``     -- whole jobs over a folder of tables: reports, recovery, retention, sync, fan-out, exports.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's functions to Python workers by value, so executors need no installed copy of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
