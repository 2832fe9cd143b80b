"""Data sources and sinks: archives, CSV files, the lookup service and the table store."""
