"""courtside: basketball box-score analytics on Spark.

The library turns fixed-width nightly and season-total reports into typed
tables, resolves player names against a roster, loads box scores
idempotently in batch or as a stream, derives possessions, shooting,
game score, usage and offensive and defensive ratings, and manages an
API-key registry together with analytics over its request log.

Everything is a ``DataFrame -> DataFrame`` transformation built from
Spark's own operators; I/O happens only at the edges (``sources``,
``operators.tables``, ``streaming``).
"""

__version__ = "0.1.0"
