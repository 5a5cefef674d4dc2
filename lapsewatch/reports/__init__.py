"""Reports on audience behaviour, data quality, models and published scores."""
