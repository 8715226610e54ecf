"""tidewater: event-stream analytics on Spark SQL and Structured Streaming.

The library is a set of ``DataFrame -> DataFrame`` functions.  The same
function accepts a batch frame (a finished log) or, where the operator allows
it, a streaming frame (the log as it arrives).  Sub-packages:

* ``sources``   – typed readers for the event tables, topics and landing files
* ``functions`` – column expressions (word splitting, epoch conversion, JSON)
* ``operators`` – keyed running aggregates, windows, lateness, patterns,
                  changelogs, partitioning and user-code hooks
* ``plans``     – the ready-made analyses built from the operators
* ``streaming`` – stateful stream processors and stream runners
* ``sinks``     – delimited files, key-value stores, search index, JDBC,
                  user-written sinks
"""

__version__ = "0.1.0"
