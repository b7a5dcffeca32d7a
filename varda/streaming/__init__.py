"""Structured Streaming versions of the stateful jobs (dialogues, catalog updates)."""
