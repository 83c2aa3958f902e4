"""Operators that prepare web text and vectors as training data for language models."""
