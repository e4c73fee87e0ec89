"""Structured Streaming jobs over the event and top-up feeds, with idempotent
micro-batch writes."""
