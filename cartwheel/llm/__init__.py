"""Operators for preparing large text corpora: filtering, de-duplication, formatting, tokenising and packing."""
