"""Readers for the input tables, the training CSV and the post stream."""
