"""Reports, features and data quality statistics computed from feeds and facts."""
