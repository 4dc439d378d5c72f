"""Column expressions for string serialization, parsing and date handling."""
