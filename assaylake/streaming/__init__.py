"""Streaming jobs that incrementally update a study's tables as lines arrive.

Files can arrive months late and none may be dropped, so no job uses a watermark. Each job produces the
same result as a single batch job over all lines, regardless of arrival order or micro-batch boundaries.
"""
