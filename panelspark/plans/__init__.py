"""Composed jobs and the per-query entry points over a panel folder."""
