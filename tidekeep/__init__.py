"""tidekeep: policy-driven data retention and type-2 change history on Spark.

A table of retention policies says, for each log table, which rows to move to a
timestamped archive and which rows to purge, by age, by a Spark SQL filter or by
both.  The library validates those policies, moves and purges rows with plain
DataFrame plans, shows live and archived rows as one view, records the outcome of
every run, and keeps a type-2 history of the policy table or of any keyed table.

Sub-packages:

* ``functions`` - column expressions: timestamps, rule documents, JSON checks.
* ``operators`` - DataFrame -> DataFrame building blocks (retention, history,
  constraints, policy bookkeeping, log profiling).
* ``sources``   - table naming, catalog resolution and the versioned table store.
* ``plans``     - whole jobs over a data set: retention runs, replays, reports.
* ``streaming`` - Structured Streaming jobs over change feeds and logs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
