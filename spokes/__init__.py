"""spokes: bike-share trip analytics and credential-age audits as Spark DataFrame jobs.

Two families of operators live here:

* trip analytics: load monthly trip files, clean them, derive a station
  dimension, attach station ids, and build the weekday and monthly reports,
  a repeatable sample and the chart tables drawn from it;
* credential-age audit: from exported vault metadata, find login items that
  are overdue for rotation, match them to their last editors, and produce an
  expiry report, a notification outbox and a delivery log.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so Catalyst can prune, push down and plan the work.
"""

__version__ = "0.1.0"
