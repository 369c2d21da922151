"""Operators for preparing large text corpora: cleaning, deduplication, tokenization and archives."""
