"""Structured Streaming jobs that incrementally update warehouse tables.

None of them uses a watermark, because accounting must include backdated rows no matter how late they arrive.
"""
