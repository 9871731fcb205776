"""Structured Streaming jobs over scraper captures."""
