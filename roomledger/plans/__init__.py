"""Multi-step pipelines that load exports and build the warehouse."""
