"""Readers and writers: stored tables, landed bar files, the versioned store and CSV export."""
