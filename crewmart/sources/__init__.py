"""Data sources and sinks: extract files, table folders, the warehouse and scratch storage."""
