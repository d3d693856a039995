"""Sources and sinks: fixed-schema readers, catalog tables, SQL and table writers."""
