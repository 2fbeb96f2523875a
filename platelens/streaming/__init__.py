"""Structured Streaming jobs that incrementally update persistent tables.

Publishers correct inspections of any age and logs arrive days late, so none of these jobs uses a
watermark. Results do not depend on micro-batch boundaries or arrival order.

Every job takes a ``StreamOutput`` and returns its running query. When restarted with the same
output, it resumes from its checkpoint without losing or duplicating data.
"""
