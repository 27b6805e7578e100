"""Generic DataFrame operators that take column names and contain no card-specific logic."""
