"""Streaming jobs that update tables incrementally. Results do not depend on arrival order, batching or restarts."""
