"""Queries and jobs: each takes a session and the export folder."""
