"""Column expressions for business rules shared by all jobs: dates, labels, night masks and rates."""
