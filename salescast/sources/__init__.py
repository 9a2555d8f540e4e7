"""Sources and sinks: delivered tables, raw CSV lines, CSV files, storage."""
