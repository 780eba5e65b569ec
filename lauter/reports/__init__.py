"""Additional gold tables and exports for BI tools."""
