"""PySpark occupancy analytics for nightly room rentals."""
