"""Column-level building blocks: decimal arithmetic, quality rules and payload parsing."""
