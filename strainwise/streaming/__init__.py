"""Structured Streaming jobs.

Each job writes its result to ``output/table`` and its checkpoint to ``output/checkpoint``, and
resumes when restarted with the same ``output``. A checkpoint is valid for one panel only. No job
sets a watermark by default, because late-arriving samples must never be dropped.
"""
