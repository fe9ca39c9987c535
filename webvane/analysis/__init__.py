"""Analyses that supplement the standard reports, organized by data domain."""
