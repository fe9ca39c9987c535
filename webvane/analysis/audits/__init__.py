"""Analyses of lab audit scores, pass rates and the drivers of their changes."""
