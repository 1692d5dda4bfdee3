"""Column expressions for value formats, naming, CSV parsing and row fingerprints."""
