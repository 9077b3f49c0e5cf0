"""chronoset: frequent event and event-pair mining over labelled time intervals, on Spark.

The package is organised the way a Spark job is put together:

* ``sources``   read and write the raw layouts (flat log, nested archive, positional JSON),
                and generate stand-in sequence databases.
* ``functions`` column expressions shared by the operators (label handling, thresholds).
* ``operators`` DataFrame -> DataFrame building blocks: current-state resolution, presence,
                support and confidence, bitmaps, the event database, itemsets, temporal
                relations, approximate counting, data-quality checks.
* ``plans``     whole jobs over a folder of tables, each a function ``(spark, data_dir, ...)``.
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
