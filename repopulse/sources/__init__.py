"""Readers and decoders for the landed inputs: stored tables, feed lines, search pages, posts."""
