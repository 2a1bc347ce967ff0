"""Data sinks: warehouse tables, snapshots, document exports and SQL databases."""
