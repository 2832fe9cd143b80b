"""Structured Streaming jobs that keep stored tables up to date and tolerate restarts and replays."""
