"""Batch jobs. Each reads its input paths, writes its output tables and returns a run report."""
