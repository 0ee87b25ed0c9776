"""Structured Streaming jobs over the change feeds.

Feed rows can be duplicated or arrive arbitrarily late, so jobs use no watermarks and never drop late data. Each job
produces the same table regardless of micro-batch boundaries and resumes from its checkpoint on restart.
"""
