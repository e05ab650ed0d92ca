"""Tests for the corpus operators. All texts, insults and personal data are synthetic."""
