"""Readers of the input tables, the synthetic generator and the writers."""
