"""isobar: hourly weather-station observations on Spark.

The package turns landed station files into a partitioned observation fact
table, keeps the station, region and time-zone dimensions, reloads a year or a
month safely, builds the sea-level pressure change mart with window functions
and audits every load against its source files.  Everything is expressed with
DataFrame and Spark SQL operations so that Catalyst plans the work and the
same code runs on a laptop and on a large cluster.

Layout
------
``functions``  column expressions: packed-field decoding, unit conversions,
               station keys, UTC offset text.
``sources``    readers for the landed tables, CSV files and delimited files.
``operators``  DataFrame -> DataFrame transformations (decode, dimensions,
               pressure analytics, audits, quality profiles, models).
``plans``      jobs that write: period replaces, snapshots, dimension
               replaces, the stored mart and the refresh entry point.
``streaming``  Structured Streaming jobs over newly landed lines and files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
