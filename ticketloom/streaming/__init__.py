"""Structured Streaming over the ticket feed: exactly-once sinks and the views built on them."""
