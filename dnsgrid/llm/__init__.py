"""Corpus preparation for language models: filtering, near-duplicate removal, mixing, tokenizing, archiving."""
