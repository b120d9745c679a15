"""Epidemic curves, rates and maps computed from the lake."""
