"""Event sources and sinks: landing folders, tables, databases and logs."""
