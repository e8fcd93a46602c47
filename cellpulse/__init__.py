"""cellpulse: live analytics of geotagged short posts on Spark.

Posts are filtered by keyword and area, snapped to 0.0001-degree map cells,
grouped over sliding time windows and summarised per cell over a six-second
buffer (count, centre, combined text). Summaries are labelled with a topic and
a sentiment from linear models stored as tables, and published as two message
feeds. The same DataFrame functions serve stored tables and Structured
Streaming sources.
"""

__all__ = ["session"]
