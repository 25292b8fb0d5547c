"""DataFrame -> DataFrame steps shared by batch jobs and streaming micro-batches.

* ``envelope``       - tombstones, envelope parsing, validation, row kinds, image decoding
* ``apply``          - latest change per key, current state, upserts, deletes, range reads, previews
* ``ordered``        - per-group row numbers, neighbours and running maxima that split hot groups
* ``capture``        - snapshots, dump diffs and keyed JSON change records
* ``source_changes`` - serial-id bulk inserts, range updates and affected-row counts
* ``offsets``        - consumer-group commits
* ``catalog``        - namespaces and tables, created when absent
* ``layout``         - day-partitioned batch writes
"""
