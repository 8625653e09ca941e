"""Composed jobs: each reads the stored tables of a folder and returns a DataFrame."""
