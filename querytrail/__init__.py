"""Capture, deliver, archive and analyse SQL statement telemetry on Apache Spark."""
