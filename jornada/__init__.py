"""Timesheet analytics on Spark.

Attendance records arrive as loaded punch tables, raw OCR replies for
photographed forms, or spreadsheet rows with differing layouts. The package
normalises all of them to one table of clock punches, computes hours worked
and produces daily, weekly and monthly totals, distributions, consistency
ratings and exportable reports for any number of employees — every step a
DataFrame operation that Spark plans, partitions and shuffles.

Subpackages:

* ``functions`` — Column expressions (punch parsing, hours, calendar buckets).
* ``operators`` — DataFrame-to-DataFrame steps (current rows, statistics,
  OCR text handling, sheet layouts, audits, ordering).
* ``sources`` — table readers, image and workbook scans, report writers.
* ``plans`` — named jobs that read tables and compose the operators.
* ``streaming`` — Structured Streaming versions of the incremental jobs.
"""
