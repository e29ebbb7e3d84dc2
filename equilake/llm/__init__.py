"""Operators that turn raw text collections into training data: filtering, deduplication, tokenizing, packing, search."""
