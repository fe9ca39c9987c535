"""Coverage and data quality of the source tables used by the reports."""
