"""Read the input tables and find their latest snapshots."""
