"""Top-k similarity search between two tables of dense vectors."""
