"""Column functions: typed JSON reads, Python-style text forms, time conversions."""
