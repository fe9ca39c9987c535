"""MLlib models trained on crawl data."""
