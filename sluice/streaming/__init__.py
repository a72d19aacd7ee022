"""Structured Streaming jobs with checkpointed, restartable sinks."""
