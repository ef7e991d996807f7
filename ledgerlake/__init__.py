"""ledgerlake: dirty daily banking feeds to clean current tables and reports, on Spark.

Layers (see README):

* ``ledgerlake.sources``  - feed tables, landing CSV files, Parquet table writers.
* ``ledgerlake.functions`` - column expressions for parsing and cleaning text.
* ``ledgerlake.operators`` - DataFrame operators: dedup, silver, reports, analyses.
* ``ledgerlake.plans``     - jobs of ``(spark, data_dir)`` that read, build and write.
* ``ledgerlake.streaming`` - Structured Streaming over arriving landing files.
"""

__version__ = "0.1.0"
