"""Reports on store contents, data quality and run outcomes."""
