"""tripnet: origin-destination trip analytics on Spark DataFrames.

Trips (one row per ride, station ids as text) become a directed station
graph of distinct routes.  On it the library ranks stations by PageRank, by
in- and out-degree and by their ratios, counts graph sizes, finds the most
ridden bikes, reshapes trips into station events, and ingests dropped trip
files as a Structured Streaming job.  See ``tripnet.plans`` for ready jobs.
"""

from tripnet.plans.station_graph import StationGraph

__all__ = ["StationGraph"]
