"""Composed jobs: the intake batch and the jobs built on it."""
