"""Hotel-stay analytics on Spark DataFrames.

Reads booking exports, hotel and weather message topics and weather files;
repairs stay dates, finds hotels with suspicious gaps between check-ins,
attaches hotel details and weather by geohash cell, classifies stays by
length, and writes year-partitioned Parquet and per-hotel CSV reports.
"""

__version__ = "0.1.0"
