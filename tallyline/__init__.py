"""tallyline: batch and streaming analytics over landed tab-separated text logs.

The library is a set of ``DataFrame -> DataFrame`` functions built from
Spark's own expressions:

* ``tallyline.functions``  - column expressions (splitting, number checks,
  key hashing, TSV formatting).
* ``tallyline.sources``    - readers for landed line tables and text files,
  and the text sinks (TSV, bucketed folders, overwrite guard).
* ``tallyline.operators``  - reusable operators: reject rules, global and
  per-group positions, checked dimension joins, incremental merges.
* ``tallyline.plans``      - the jobs: word counts, page views, mobile traffic,
  people and salary ordering, employee/department joins, landing reports.
* ``tallyline.streaming``  - the same jobs as Structured Streaming queries.
* ``tallyline.cli``        - ``python -m tallyline JOB TABLES_DIR OUT_DIR``: run
  one job and write its output folder (or fold new files into a merged or
  streamed table).
"""

__version__ = "0.1.0"
