"""Structured Streaming versions of the ingestion and refresh jobs."""
