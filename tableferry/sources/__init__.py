"""Source readers for APIs, feeds, files and databases."""
