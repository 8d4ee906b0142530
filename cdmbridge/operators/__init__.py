"""Generic relational operators.  None of them knows about clinical tables."""

from cdmbridge.operators.closure import descendants, transitive_closure
from cdmbridge.operators.frequent import most_frequent
from cdmbridge.operators.ids import assign_ids
from cdmbridge.operators.intervals import merge_intervals, span_starts
from cdmbridge.operators.small import small_table

__all__ = ["assign_ids", "merge_intervals", "most_frequent", "small_table", "span_starts",
           "descendants", "transitive_closure"]
