"""Readers and writers of the listing lake."""
