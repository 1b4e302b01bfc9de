"""Column-level functions: text matching, parsing, casts, dates and revenue."""
