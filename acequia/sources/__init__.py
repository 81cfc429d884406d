"""Data I/O: schemas, file storage, landed responses and incrementally updated tables."""
