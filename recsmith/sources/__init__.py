"""Readers and writers: log and catalogue scans, raw log lines, reviews,
message topics and the versioned model store."""
