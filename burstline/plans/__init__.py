"""Composed jobs: a lazily built chain of stages over one data folder, and the named queries."""
