"""Readers and writers of the sequence layouts, and the stand-in data generator."""
