"""Structured Streaming jobs (``jobs``) and the helpers that run them to
completion with a checkpoint (``runner``)."""
