"""Standard reports for a set of origins."""
