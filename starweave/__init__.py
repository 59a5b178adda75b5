"""starweave: an incremental star-schema loader and warehouse analytics library on Spark.

The library reads recently changed rows of a transactional source, cleanses them with native
column expressions, validates keys, lengths and required values, and upserts the accepted rows into
dimension and fact tables. Around that load it offers change-feed analysis, data-quality reports and
warehouse summaries, all as DataFrame-in, DataFrame-out operators that Spark plans and distributes.

Subpackages:

* ``functions``  column rules (phone, state, category, status, margin, amounts, time)
* ``operators``  DataFrame operators (extract, validate, upsert, reports, change feed, sketches)
* ``sources``    table readers with declared schemas (files and JDBC)
* ``plans``      runnable jobs over a folder of tables: loads, refreshes and reports
* ``streaming``  Structured Streaming application of the order change feed
"""

__version__ = "0.1.0"
