"""dockpulse: Spark jobs for bike-share station snapshot analytics.

The library validates and idempotently lands snapshot files, loads a raw
table once, derives a flagged staging view, builds a per-station mart and an
hourly network mart, runs data checks, profiles raw data and produces ranked
reports, forecasts and streaming views over a live feed.  Every job is a
composition of DataFrame operations so that Spark plans, partitions and
shuffles the work.
"""

__version__ = "0.1.0"
