"""tidepool: Spark DataFrame operators and batch jobs that turn raw delimited extracts
into typed tables and reports.

The package is organised by role:

* ``sources``   - reading raw tables and files, raw zones, catalog tables, CSV output.
* ``functions`` - Column-level helpers: lenient casts, array helpers, labels.
* ``operators`` - DataFrame-to-DataFrame building blocks (projection, filters,
  missing values, joins, aggregation, profiling, ordering, set operations).
* ``plans``     - the cleaning steps and reports of each dataset, composed from operators.
* ``streaming`` - Structured Streaming versions of the movement load and daily traffic.
* ``jobs``      - one callable per report, taking a Spark session and a folder of raw tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
