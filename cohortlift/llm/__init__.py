"""Preparation of text for language-model training: duplicates, quality,
language, personal data, benchmark leaks, fingerprints and tokens."""
