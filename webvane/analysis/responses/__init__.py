"""Response body analyses: feature usage and third-party hosts."""
