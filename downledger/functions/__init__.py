"""Column expressions: Persian calendar, key normalisation, exact hours and prices."""
