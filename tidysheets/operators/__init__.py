"""Reusable DataFrame-to-DataFrame transformations. They do not access paths or write tables."""
