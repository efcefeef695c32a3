"""Structured Streaming forms of the ad-feed analyses.

Every job reads the feed as a stream, checkpoints its read positions and
state under a folder of the shared checkpoint root, and writes through
``foreachBatch`` into stores that a replayed batch overwrites rather than
adds to, so a stop and restart neither loses nor double-counts clicks.
"""
