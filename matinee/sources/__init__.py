"""I/O utilities for reading tables and delimited text and for publishing results."""
