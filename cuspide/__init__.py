"""cuspide: a Spark-native star-schema warehouse for dental billing.

The package extracts and cleans operational tables, maintains slowly changing
dimensions (type 1, type 2 and hybrid), generates the calendar, age-band and
tooth-location dimensions, loads billed lines incrementally into a fact table
with point-in-time key lookups, and runs integrity audits and reports over the
result.  Every step is a DataFrame transformation; storage is Parquet.

Layout
------
``sources``    declared schemas, source reads, as-of snapshots, warehouse paths
``functions``  column expressions: cleaning, tooth location, calendar, money
``operators``  generic operators: surrogate keys, SCD merge, lookups, audits
``plans``      the dental warehouse: extracts, loads, fact load, reports
``streaming``  Structured Streaming versions of the incremental jobs
"""

import sys

from pyspark import cloudpickle

from cuspide.session import build_session, work_dir

# Ship this package's Python functions (pandas UDF bodies) to executors by
# value, so a job runs whether or not the executors have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "work_dir"]
