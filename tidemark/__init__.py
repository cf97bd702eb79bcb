"""tidemark: incremental warehouse loading and reporting on Spark.

A load is described by a :class:`~tidemark.spec.LoadSpec` (columns, keys and the
slowly-changing-dimension flags of each column).  Every mutation is a pure
function ``(target, batch) -> next target`` built from DataFrame operations, so
Catalyst plans the whole load and each run writes its result to a new location.
"""

__version__ = "0.1.0"
