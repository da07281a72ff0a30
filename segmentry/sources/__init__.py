"""Readers for the shop's source tables and files, and writers for job output."""
