"""feedworks: ingest, clean, summarise and export tabular feeds with Spark.

Packages:

* ``functions`` -- column expressions for cleaning (lenient numbers, postal
  codes, confidence bands, detection times).
* ``sources`` -- CSV folder trees, JSON Lines, ZIP archives, JDBC tables.
* ``sinks`` -- tables at a path, single-file CSV, catalog tables, JDBC.
* ``operators`` -- counts and shares, keyed merges, spatial grouping.
* ``plans`` -- the wildfire, meeting, population and score workflows.
* ``streaming`` -- the same workflows fed incrementally with checkpoints.
* ``jobs`` -- ready-to-run jobs over a folder of Parquet input tables.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (CSV header peeks,
# ZIP member parsing) are shipped with their code, so executors need no
# installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
