"""Readers for the application feed, its dictionary and raw text lines, and
writers for reports, keyed counts, merged lists and prepared datasets."""
