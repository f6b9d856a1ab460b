"""Structured Streaming jobs: the post stream, continuous scoring into the
durable feed, the keyed result store fed from the feed, and watermarked
views."""
