"""Table I/O: layer directories, CSV files, file deliveries and keyed tables."""
