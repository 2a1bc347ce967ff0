"""Reports on prices, listings, sellers, stocks and data quality."""
