"""Named jobs over a folder of tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the tables it needs from
``folder`` (``<folder>/<name>.parquet``) and returns its result without collecting it. The jobs
are grouped by purpose:

* ``decoding``  - envelopes, row kinds, images and decoding checks;
* ``state``     - current state of keyed tables built from the change log;
* ``history``   - per-key change histories in arrival order;
* ``stream_health`` - delivery, lag and skew diagnostics of the change topics;
* ``capture``   - change events made from source-table dumps and bulk changes;
* ``setup``     - namespace and table setup requests;
* ``pipelines`` - the streaming jobs that write tables exactly once.

Modules also hold DuckDB SQL stating the expected result where it can be stated in SQL; the
tests compare each job with it.
"""
