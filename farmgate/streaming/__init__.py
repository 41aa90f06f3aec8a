"""Structured Streaming jobs that update tables as new files arrive.

No job sets a watermark, because quotes can arrive up to a year late and must count exactly once.
"""
