"""Runnable jobs over a folder of tables, each taking ``(spark, base_dir)``.

* ``extract_jobs``    change windows, supplier enrichment, ISO hand-over text, parallel scans
* ``rule_jobs``       one column rule over a whole table (phones, states, categories, margins)
* ``load_jobs``       the incremental loads, full and initial loads, upserts, gate and quarantine
* ``report_jobs``     warehouse summaries over the order fact and dimensions
* ``quality_jobs``    reconciliation, missed changes, key checks, duplicates, profiles
* ``feed_jobs``       analysis of the order change feed
* ``sketch_jobs``     bounded-memory distinct counts, quantiles and heavy hitters
* ``generation_jobs`` serial keys, seeded orders, appends
* ``model_jobs``      cancellation risk of open orders

``loads``, ``tables`` and ``workspace`` hold the load machinery the jobs share.
"""
