"""Shared-storage helpers: paths, reliable checkpoints and tables with atomic commits."""
