"""DataFrame operators.  Each takes and returns lazy DataFrames; only fitting and writing run actions."""
