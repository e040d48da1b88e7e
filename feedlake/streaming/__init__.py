"""Structured Streaming over the raw zone: every landing is a new file the stream picks up.

Queries run with ``trigger(availableNow=True)`` by default, which processes what has landed and stops,
so a scheduler can run them like batch jobs; progress lives in a checkpoint folder, and a restart
resumes from it without losing or repeating rows.
"""
