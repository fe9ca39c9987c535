"""Technology analyses: adoption, co-occurrence and migrations."""
