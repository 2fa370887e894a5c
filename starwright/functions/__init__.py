"""Column expressions: calendar attributes, linguistic ordering and report slices."""
