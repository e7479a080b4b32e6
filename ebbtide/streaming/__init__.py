"""Structured Streaming jobs: live views of the run log and a filter for late-arriving rows.

An audit log must not drop late events, so the views use no watermark and produce the same result
regardless of batching, event order or restarts. Only the time-sensitive alerts use a watermark.
"""
