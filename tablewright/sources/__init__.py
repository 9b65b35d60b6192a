"""Data sources: REST APIs, landed JSON files, CSV extracts and the service's own tables."""
