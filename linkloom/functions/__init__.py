"""Column expressions for titles, markup and timestamps."""
