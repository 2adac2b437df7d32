"""Read-only analyses of the archive, the feed and the delivery records."""
