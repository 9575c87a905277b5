"""Structured Streaming forms of the ingest, upsert and refresh jobs."""
