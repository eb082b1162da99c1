"""staylake: a short-term rental analytics warehouse built on Spark DataFrames.

The library cleans raw listing, calendar and review tables, models them as a
dimensional warehouse with one fact row per listing night, checks keys and data
quality before loading, and answers price, availability, occupancy and revenue
questions by time, area and room type.

Layout:

* ``functions``  column expressions: money and date parsing, flags, calendar parts
* ``sources``    raw-table readers, CSV export/ingest, catalog tables, JDBC publish
* ``operators``  generic DataFrame operators (exact median, dense numbering,
                 period-to-date totals, runs, connected components, ...)
* ``plans``      the rental model: cleaning, warehouse, quality checks, measures,
                 dashboards, analytics, models and the refresh jobs
* ``streaming``  Structured Streaming jobs over the calendar re-scrape feed
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
