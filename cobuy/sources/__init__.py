"""Readers of the shop exports and the tables jobs write."""
