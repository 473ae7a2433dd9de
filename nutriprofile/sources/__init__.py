"""Reading and writing: product tables, delimited exports and keyed tables."""
