"""Readers for folders, file formats, archives, databases and document collections."""
