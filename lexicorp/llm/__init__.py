"""Preparation of training text for language models: deduplication, filtering, mixing and tokenizing."""
