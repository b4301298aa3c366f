"""Readers for source files and storage for load results."""
