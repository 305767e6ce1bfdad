"""Structured Streaming stages. Each recovers from its own checkpoint without loss or duplicates."""
