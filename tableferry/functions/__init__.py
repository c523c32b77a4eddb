"""Column expressions that return null on invalid input and do not depend on the session time zone."""
