"""Idempotent jobs that write and maintain output tables."""
