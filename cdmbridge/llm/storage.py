"""Intermediate tables in the folder that all executors share."""

from cdmbridge.operators.storage import new_folder, stored

__all__ = ["new_folder", "stored"]
