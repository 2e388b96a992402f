"""moodcast: sentiment analytics over streams and tables of short social posts, on Spark.

The package is organised by what each part does:

* ``functions``  column expressions (text cleaning, time parsing, payload decoding, CSV fields)
* ``sources``    table schemas, readers and writers (archive, published buckets, index, exports)
* ``operators``  DataFrame -> DataFrame transforms (filters, tallies, index upkeep, metrics, features)
* ``plans``      end-to-end batch jobs and named queries over a folder of tables
* ``streaming``  Structured Streaming jobs (ingest, producer, in-stream scoring and tallies)
"""

__version__ = "0.1.0"
