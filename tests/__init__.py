"""Test suite for farmgate."""
