"""Update log processing: merges, version history and point-in-time metrics."""
