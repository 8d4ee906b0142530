"""Column expressions shared by the jobs."""

from cdmbridge.functions.columns import (
    DECIMAL,
    as_text,
    midnight,
    null,
    parse_decimal,
    practice_of,
)

__all__ = ["DECIMAL", "as_text", "midnight", "null", "parse_decimal", "practice_of"]
