"""I/O for input tables with declared schemas, output tables and shared storage."""
