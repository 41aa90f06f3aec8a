"""Batch jobs. Each reads stored layers, applies operators, writes output and is safe to rerun."""
