"""Column expressions: event time, minute rounding, number parsing and XML cuts."""
