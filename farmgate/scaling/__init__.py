"""Utilities that keep jobs distributed under heavy key skew."""
