"""DataFrame transformations.

Two rules make them robust to key skew:

* Raw rows are only grouped in aggregations, which Spark combines on the map side.
* Windows and collected lists only cover groups with one row per day, so the date range bounds their size.
"""
