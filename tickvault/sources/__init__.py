"""Table schemas, readers, writers and working folders."""
