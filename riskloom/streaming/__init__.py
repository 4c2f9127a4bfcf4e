"""Structured Streaming jobs that read applications and outcomes from landing folders."""
