"""Readers: table dumps, topic streams and saved page archives."""
