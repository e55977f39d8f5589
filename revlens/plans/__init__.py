"""Analytical models: scores, marts, activation feeds and dashboard tables."""
