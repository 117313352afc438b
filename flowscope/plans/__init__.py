"""Composed jobs: each reads its input, runs the operators and returns answers."""
