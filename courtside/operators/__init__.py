"""DataFrame-to-DataFrame operators: lines, games, metrics, name resolution,
table maintenance, the key registry and request-log analytics."""
