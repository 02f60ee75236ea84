"""Column expressions: punch parsing, hours worked, calendar buckets, formats."""
