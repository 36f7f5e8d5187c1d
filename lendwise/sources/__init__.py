"""Readers for loan extracts, status feeds, score outcomes and fixed tables."""
from lendwise.sources.tables import read_table

__all__ = ["read_table"]
