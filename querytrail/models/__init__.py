"""Models trained on the archive: latency, failure risk, workload clusters and load."""
