"""Column builders: statistics corrections, encodings and number formatting."""
