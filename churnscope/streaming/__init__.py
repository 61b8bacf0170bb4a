"""Structured Streaming jobs that keep the marts current as extract rows land."""
