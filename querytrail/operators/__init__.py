"""DataFrame transformations for the capture pipeline, and their shared building blocks."""
