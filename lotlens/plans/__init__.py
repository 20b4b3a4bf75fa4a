"""Disposition, training and scoring jobs that chain the operators and persist their results."""
