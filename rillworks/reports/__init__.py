"""Batch analyses over stored feeds, message logs and extracts."""
