"""cohortcast: lifecycle push-campaign audiences built as Spark DataFrame jobs.

From client registrations, receipts and online-shop sale lines the library finds
registered clients who never bought online, tracks their enrolment across daily
runs in an append-only registry, splits them into stable test audiences, matches
each to the offer due at their milestone day, and publishes recipient lists.

Layout:
  functions/  Column -> Column rules (ages, stages, audiences, labels)
  sources/    typed readers for the input tables, the offer sheet and JDBC
  operators/  DataFrame -> DataFrame building blocks (buyers, cohorts, offers, ...)
  sinks/      append-only ledgers and published snapshots (exports, quarantine)
  plans/      the two campaign rounds, reports and multi-day replays
  streaming/  Structured Streaming jobs over arriving sale lines
  jobs        one entry point per job, taking (spark, tables_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
