"""Readers for exports and delivered files, and storage for output tables."""
