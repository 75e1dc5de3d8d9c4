"""Structured Streaming jobs that consume the topic. Each is checkpointed and can be stopped and restarted."""
