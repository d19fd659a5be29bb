"""Readers and writers of the review, purchase and update tables."""
