"""Structured Streaming jobs: incremental report loads and request-log counts.

Streams run with checkpointed progress, so a stopped job resumes where it
left off. Every sink write is keyed by micro-batch id and replaces that
batch's output, so a replayed batch changes nothing.
"""
