"""hopline: turn recurring JSON snapshots of a brewery directory into validated, report-ready tables.

The library is a set of DataFrame operators on the public PySpark API:

* ``sources``   -- paged REST endpoints, landed JSON snapshots, stored tables
* ``sinks``     -- dated landing, partitioned overwrite/append with schema checks
* ``functions`` -- column expressions (file dates, lenient numbers, text keys)
* ``operators`` -- validation rules, error exclusion, snapshot history, feed checks
* ``plans``     -- the bronze/silver/quality/gold stages and the reports built on them
* ``streaming`` -- checkpointed file streams for ingest, findings and summaries

Every operator takes and returns DataFrames; paths, columns, rules and clocks are
arguments, and importing a module does no work.
"""

__version__ = "0.1.0"
