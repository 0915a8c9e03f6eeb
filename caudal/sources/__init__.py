"""Readers for the landing folder, the message log and the stored tables."""
