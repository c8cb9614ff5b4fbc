"""Terminal downtime and contractor penalty analytics on Spark.

The package turns a monitoring log of card-terminal statuses into outage
intervals, drops outages that transactions contradict, attributes the rest to
the marketer (contractor) holding the terminal's contract, splits the charged
hours over Persian (Solar Hijri) calendar months and prices the monthly totals
on a tiered tariff.  Every step is a DataFrame-to-DataFrame function built from
native Spark expressions, so Catalyst plans the whole chain as one job.

Layout:

* ``functions`` - column expressions: Persian calendar, terminal codes, hours.
* ``sources``   - table schemas, readers, quarantine and table sinks.
* ``operators`` - the relational building blocks (states, evidence, contracts,
  month splits, billing, audits and reports).
* ``plans``     - ready-made jobs that read the raw tables from a folder and
  return one result each.
* ``streaming`` - Structured Streaming versions of the ingest and live views.
"""

from downledger.params import RunParams

__all__ = ["RunParams"]
