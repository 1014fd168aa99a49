"""Structured Streaming versions of the cleanup and of live reports over prepared trips."""
