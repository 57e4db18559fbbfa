"""Reusable operators: surrogate keys, load policies, quality checks, layouts, lookups."""
