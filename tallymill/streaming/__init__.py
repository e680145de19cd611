"""Structured Streaming jobs that incrementally update tables from incoming files.

Rows can arrive weeks late and update earlier ones, so no watermark could bound the state, and none
is used. Each stream keeps its state in partitioned warehouse tables instead, and a micro-batch
rewrites only the affected partitions. A ``stream_*`` function processes all available files, stops,
and returns the stored result; calling it again on the same warehouse resumes where it left off.
With an ``interval`` such as ``5 minutes`` it keeps running until its query is stopped.
"""
