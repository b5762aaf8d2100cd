"""Whole jobs: read a data folder's tables, run operators, write stages."""
