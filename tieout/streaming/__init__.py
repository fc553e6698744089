"""Structured Streaming intake of the landing zone."""
