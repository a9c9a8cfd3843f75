"""Sources and sinks: message topics, landed CSV files and tables."""
