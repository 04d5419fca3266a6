"""Composed jobs: transforms, loads, views, reports and pipelines."""
