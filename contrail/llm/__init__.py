"""Preparation of language-model training text: cleaning, counting, deduplication, mixing and encoding."""
