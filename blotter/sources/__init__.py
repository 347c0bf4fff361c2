"""Data I/O: table schemas, table storage, CSV exports and the method-code lookup."""
