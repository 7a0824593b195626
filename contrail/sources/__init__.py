"""Sources and sinks: the delivered tables, landed CSV lines, the ingest job and the report sink."""
