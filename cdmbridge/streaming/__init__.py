"""Structured Streaming versions of the conversion steps that must keep up with
events as they arrive, late and out of order."""

