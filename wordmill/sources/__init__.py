"""Readers: the line feed and change feed of a corpus folder, text folders, saved outputs."""
