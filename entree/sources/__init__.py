"""Readers for the labelled record tables and the raw CSV line feed."""
