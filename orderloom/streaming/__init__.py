"""Structured Streaming jobs that keep tables up to date as feed files arrive.

None of them uses a watermark: duplicates and corrections are handled no matter how late they arrive.
"""
