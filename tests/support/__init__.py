"""Test data, brute-force reference implementations and row comparison helpers."""
