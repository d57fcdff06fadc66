"""I/O for reading input tables and persisting output and intermediate tables."""
