"""Readers and writers: project tables, line files, label files, saved models."""
