"""Readers for the feed, relay lines, lexicons, taxonomy, watchlists and timeline files."""
