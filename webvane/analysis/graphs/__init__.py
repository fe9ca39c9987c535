"""Relationships between sites: redirects, shared ownership and links."""
