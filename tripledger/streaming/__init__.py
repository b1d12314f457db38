"""Structured Streaming jobs. None uses a watermark, as trips arriving months late must be counted."""
