"""linescope: subscriber analytics as composable Spark DataFrame operators.

Location pings, navigation routes, payment feeds, account records and
free-text addresses become per-line feature tables: a place catalogue
matched across cells, Wi-Fi access points and map POIs; dwell times and visit
habits; commute and transport profiles; daily and monthly spending;
demographic signals; canonical address keys and a customer master.

Layout:

- ``sources``   readers and writers (period reads, delimited extracts, the
                building registry, partition-replacing sinks)
- ``functions`` shared column expressions (distance, day bands, padding,
                parsing of dates and amounts)
- ``operators`` DataFrame-to-DataFrame operators, one module per subject
- ``plans``     end-to-end queries and jobs over a folder of tables
- ``streaming`` Structured Streaming intake jobs
"""

__version__ = "0.1.0"
