"""DataFrame-to-DataFrame operators: trips, graph metrics, PageRank, rankings, fleet."""
