"""Data-quality checks. Each returns its findings as rows and never fails a run."""
