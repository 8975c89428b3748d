"""roadflow: road-network traffic analytics on Spark DataFrames.

Ingests street-map elements, traffic counts, speed survey reports and hourly
weather forecasts; cleans, deduplicates and profiles them; rolls measurements up
per street; builds a routing graph with a traffic- and weather-adjusted cost on
every edge; and compares shortest, fastest and adjusted routes for whole tables
of origin/destination requests.
"""

__version__ = "0.1.0"
