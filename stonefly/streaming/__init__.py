"""Structured Streaming jobs: exactly-once file loads and stateful order feeds."""
