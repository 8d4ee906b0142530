"""Preparing text for language-model training: cleaning, deduplication, decontamination,
token counting, chat formatting, packing and token storage."""
