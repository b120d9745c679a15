"""Readers and writers for the raw zone, the clean zone, the lake and the published datasets."""
