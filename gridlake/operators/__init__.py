"""Generic DataFrame transformations with no racing-specific logic."""
