"""End-to-end jobs that write tables or publish files, and return what they wrote."""
