"""Structured Streaming jobs that incrementally update tables as judgements and edits arrive.

None of the jobs sets a watermark, so late data is never dropped. Results do not depend on
micro-batch boundaries, arrival order or restarts.
"""
