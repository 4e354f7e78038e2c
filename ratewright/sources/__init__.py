"""Utilities for reading inputs, writing results and truncating lineage."""
