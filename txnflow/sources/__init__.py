"""Readers for the topic (as an export table or a live stream) and for stored tables."""
