"""Reusable DataFrame transformations: joins, merges, lookups, graphs and similarity."""
