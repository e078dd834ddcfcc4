"""Runnable jobs: one function per job, taking (spark, tables_dir).

`tables_dir` holds the input tables as `<name>.parquet`. Jobs that write (the
registry, exports, quarantine, stream sinks) write into a fresh workspace under
the session's spark.checkpoint.dir, seeded from the input tables, and return
what they wrote, read back. Every job uses the default run day 2024-06-01 of the
bundled data; the library functions they call take the run day as a parameter.
"""
