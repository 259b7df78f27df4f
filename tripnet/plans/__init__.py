"""Ready jobs: the station graph, per-table jobs and the CSV-reading reports."""
