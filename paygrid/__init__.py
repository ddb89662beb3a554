"""paygrid: revenue concentration and break-even pricing on Spark.

The library works on per-user ad-revenue extracts.  It spreads revenue that
no user id carries over the complete rows, ranks users and measures how
concentrated revenue is against impressions, summarises revenue per segment
and prices an ad-free add-on over a grid of adoption levels.  Every operator
takes and returns Spark DataFrames; the heavy work runs as distributed Spark
aggregations, joins and windows.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
