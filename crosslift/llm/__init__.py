"""Operators that prepare training text: extraction, cleaning, deduplication, mixing and
tokenised output."""
