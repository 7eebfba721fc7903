"""rosterflow: Spark jobs that land, check, load, export and profile character-catalog snapshots.

The package is organised the way a Spark user composes work:

* ``functions``  - Column expressions (IP address rules, JSON payload rules, text folding).
* ``sources``    - readers and writers (HTTP fetch, JSON, CSV, JDBC, file tables).
* ``operators``  - DataFrame -> DataFrame operators (table rules, profiling, snapshots, fetch logs,
  payload parsing, sketches, identity clustering).
* ``plans``      - end-to-end jobs over the raw tables, each a function ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming versions of the landing and monitoring jobs.
"""

__version__ = "0.1.0"
