"""Analytics built on the core models: occupancy breakdowns, room timelines and tenant metrics."""
