"""Data models (dimensions, facts, reports and checks), defined as DataFrame transformations.

A model is named after its output table and takes the *current* rows of its inputs. Its wrappers:

* ``derive_*(catalog)`` builds it directly from raw source data, for use by downstream models;
* ``publish_*(spark, source_dir, warehouse_dir)`` derives it and overwrites its warehouse table;
* ``query_*(spark, source_dir)`` derives an analysis or check that isn't stored.

The scheduled jobs in ``tallymill.jobs`` run the same models on stored tables instead.
"""
