"""Readers: whole files, text lines, file globs and message streams."""
