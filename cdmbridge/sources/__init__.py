"""Declared schemas of the raw extract and readers that apply them."""

from cdmbridge.sources.tables import SOURCE_SCHEMAS, Sources, read_source

__all__ = ["SOURCE_SCHEMAS", "Sources", "read_source"]
