"""farelens: taxi-trip analytics on Spark.

Loads raw trip records and their side tables (zones, weather, holidays),
profiles and cleans them, summarises valid trips per pickup zone and hour,
enriches the summaries with calendar, borough and weather attributes, and
encodes them as features for a fare model. Every job is a lazy DataFrame
plan, so the work stays distributed; only bounded results (a handful of
statistics, a category dictionary) ever reach the Spark driver.

Layout:

* ``sources``   - readers, sinks, schema checks and session views
* ``functions`` - column expressions (predicates, date parts, text scrubbing,
  binning, hashing)
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - the named jobs, each taking ``(spark, data_dir)``
* ``streaming`` - the incremental versions of the running totals
"""

__version__ = "0.1.0"
