"""Column expressions for URLs, snapshot names, audit reports and response bodies."""
