"""Relational operators: DataFrame-to-DataFrame transformations."""
