"""Test utilities: reference implementations, synthetic tables and result comparison helpers."""
