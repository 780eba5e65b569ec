"""Data sources and sinks: the paginated API, bronze snapshots and stored tables."""
