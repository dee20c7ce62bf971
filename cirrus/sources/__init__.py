"""Readers of the landed data and of the forecast tables, batch and streaming."""
