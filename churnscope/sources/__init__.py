"""Readers, cleaning and sinks."""
