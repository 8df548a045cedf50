"""Structured Streaming jobs. Each builds a `StreamJob` to be run with `start` or `drain`."""
