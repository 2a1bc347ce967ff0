"""Data sources: input tables, watchlist files, legacy archives and web services."""
