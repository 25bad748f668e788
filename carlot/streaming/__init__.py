"""Structured Streaming jobs over the real-time ad feed.

Every job reads a stream of feed messages (``msg_id``, ``feed_partition``,
``feed_offset``, ``received_at``, ``msg_key``, ``payload``), checkpoints its
progress, and writes through sinks that are idempotent per micro-batch, so a
stopped job resumes with no lost or repeated output.
"""
