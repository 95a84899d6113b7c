"""Incrementally update stored tables from change data capture (CDC) feeds, without a full refresh."""
