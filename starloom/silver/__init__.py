"""Silver layer: typed, renamed source rows that passed validation."""
