"""caselake: Spark DataFrame operators and jobs for case records in a raw / trusted / refined lake.

The package is organised by what each part does:

- ``caselake.functions``: Column -> Column parsing and normalisation rules.
- ``caselake.operators``: DataFrame -> DataFrame cleaning, combining, summarising,
  profiling, case-history and machine-learning operators.
- ``caselake.sources``: readers and writers for the raw zone, the lake, JDBC tables and
  exported prediction files.
- ``caselake.plans``: jobs that chain operators, and entry points that run a named query
  over a folder of tables.
- ``caselake.streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
