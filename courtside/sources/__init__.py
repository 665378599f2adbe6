"""Readers at the edge of the library: stored tables and landed report files."""
