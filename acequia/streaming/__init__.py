"""Structured Streaming jobs over device messages and landed files.

Messages can be duplicated or arrive days late, and a late message may change later decisions. A
watermark would drop late data, and state without a watermark would grow unbounded. These jobs therefore
store their history in keyed tables on shared storage, partitioned by day. Each micro-batch reads
only the affected days and devices and commits the changed rows under its batch ID. The
result is independent of arrival order, batch boundaries and restarts.
"""
