"""Readers for the delivered feeds and writers for the finished star."""
