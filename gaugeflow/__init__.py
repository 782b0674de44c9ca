"""gaugeflow: river-gauge and weir time series on Apache Spark.

The package turns raw station readings, hourly weir stage and daily bypass
flow into the tables a hydrologist works with: hourly, daily and monthly
means, water-year calendars, the floodplain inundation counter, annual flood
summaries, peaks, events and modelling tables.

Layout:

* ``functions``  column expressions (time parsing, water calendar, strict mean)
* ``sources``    table readers with explicit schemas, CSV and zip readers/writers
* ``operators``  DataFrame -> DataFrame transformations keyed by site
* ``plans``      end-to-end jobs that read tables from a folder and return or
                 write results; each takes ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the ingest and update jobs,
                 with snapshots of their update logs

Every operator keeps the station key in its grouping, windows and joins, so
one job covers any number of gauges.
"""

__version__ = "0.1.0"
