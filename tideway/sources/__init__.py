"""Readers: declared-schema table scans, message topics, CSV lines, JSON
documents, change-capture envelopes, JDBC and incremental file streams."""
