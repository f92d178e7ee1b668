"""tidemark: incremental table synchronisation on Spark.

Keeps warehouse tables in step with the operational tables they are copied from.
A sync reads the target's high-water mark, captures the source rows that are new
or changed beyond it, reshapes them with DataFrame expressions, stages them as
CSV and loads them by append or keyed upsert, publishing each target version
all or nothing.

Sub-packages:

* ``functions`` - column expressions (null handling, code decoding, discount and
  tax arithmetic, text rendering).
* ``operators`` - DataFrame operators (marks, delta capture, paging, upsert,
  line-fact enrichment, audits, key-range planning).
* ``sources`` - readers and writers (table catalogs, JDBC scans, CSV staging, the
  versioned target store).
* ``plans`` - table specs and sync jobs built from the operators.
* ``streaming`` - Structured Streaming upsert and append sinks.
* ``session`` - a session builder with the settings the jobs rely on.
"""

__version__ = "0.1.0"
