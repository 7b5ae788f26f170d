"""starwright: build a validated sales star schema from raw retail feeds and report on it with Spark.

The library is a set of DataFrame -> DataFrame functions grouped by stage:

* ``functions``  column expressions (trimming, date parsing, money, customer rules, calendar)
* ``sources``    readers for the delivered feeds and writers for the finished star
* ``operators``  cleaning, profiling, dimension/fact builders, checks, measures and reports
* ``plans``      whole jobs composed from operators, each taking ``(spark, tables_dir)``
* ``streaming``  the Structured Streaming job that keeps monthly revenue current
"""

__version__ = "0.1.0"
