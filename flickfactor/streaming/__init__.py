"""Structured Streaming versions of the maintenance jobs over the rating log and comment export."""
