"""Structured Streaming loads over a folder of CSV drops."""
