"""Readers for the stored post stream, the raw feed, the models and the rules."""
