"""Readers and writers for the raw, processed and curated layers and the warehouse."""
