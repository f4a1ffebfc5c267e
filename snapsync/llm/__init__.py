"""Operators that turn a document corpus into training data, and their queries."""
