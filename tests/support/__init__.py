"""Test data builders, a row-by-row reference model of the platform, and comparison helpers."""
