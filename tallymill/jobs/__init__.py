"""Jobs that maintain the warehouse. They persist state between runs and are safe to restart.

* ``run_*(spark, source_dir, warehouse_dir, ...)`` executes a single run, as invoked by a scheduler.
* ``replay_*(spark, source_dir, warehouse_dir, ...)`` backfills a series of past runs, each reading
  the source as of its run time, and reports the results. If no warehouse directory is given, it
  uses a new one, which is useful for auditing the job against real source data.
"""
