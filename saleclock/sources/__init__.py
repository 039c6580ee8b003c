"""Data I/O: declared schemas, stored tables, CSV staging tables and document folders."""
