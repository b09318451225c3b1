"""Reports on leads, dealers, prices and data quality. Each reads the warehouse and returns a DataFrame."""
