"""tagstream: hashtag trends and topic sentiment over short-post feeds, on Spark.

The package is organised by role:

* ``tagstream.sources``    readers for the feed, relay lines, lexicons, taxonomy and timeline files
* ``tagstream.functions``  column expressions (text cleaning, JSON checks, time buckets)
* ``tagstream.operators``  DataFrame -> DataFrame transforms that work in batch and streaming
* ``tagstream.streaming``  Structured Streaming runners and idempotent sinks
* ``tagstream.plans``      end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame
"""

__version__ = "0.1.0"
