"""Readers: project tables, the raw feed drop folder, image folders, logs and fixtures."""
