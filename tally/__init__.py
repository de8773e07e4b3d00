"""Tournament analytics and type 2 history on Spark DataFrames.

Subpackages:

* ``functions``  column expressions shared by the operators (scoring, text rules);
* ``sources``    readers and writers: tables, raw text lines, totals files, versioned stores;
* ``operators``  DataFrame -> DataFrame building blocks (tournament, SCD2, profiling, quality);
* ``plans``      whole jobs and the named queries over a folder of tables;
* ``streaming``  Structured Streaming versions of the feed jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
