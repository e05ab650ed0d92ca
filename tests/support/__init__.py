"""Test helpers: result comparisons, sample tables and brute-force reference implementations."""
