"""quayside: ingestion jobs for lake tables, written as Spark DataFrame and streaming jobs.

The package loads relational tables into lake tables (filtered, partitioned,
idempotent or keyed upserts), reads keyed tables back, maintains them
(compaction, hash-bucket splits and merges, change folding), decodes request
metric messages in Avro binary and Avro JSON, and runs checkpointed,
rate-limited streams with event-time watermarks.

Subpackages:

* ``functions`` - column expressions (rounding, time handling, hashing,
  record formats, Avro encodings).
* ``operators`` - DataFrame transformations (latest row per key, running
  maxima in arrival order, bucket planning, de-duplication).
* ``sources`` - declared-schema reads of tables, JDBC and message landings.
* ``plans`` - the batch jobs, composed from the pieces above.
* ``streaming`` - Structured Streaming jobs.
"""
