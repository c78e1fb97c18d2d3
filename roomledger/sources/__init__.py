"""I/O for Parquet inputs, export files, the warehouse and shared scratch space."""
