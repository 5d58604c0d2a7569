"""Structured Streaming jobs: continuous fact append, live monthly KPIs, repeated-id watch."""
