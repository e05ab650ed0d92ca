"""Batch jobs for the credit-card propensity model, composed from the operators."""
