"""Operators that clean, deduplicate and encode text collections for language-model training."""
