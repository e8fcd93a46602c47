"""Structured Streaming forms of the jobs: watermark, checkpoint, restart."""
