"""Column expressions used across the jobs. All are built from Spark's own
functions, so they run inside whole-stage code generation."""

__all__ = [
]
