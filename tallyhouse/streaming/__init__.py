"""Structured Streaming loads that keep staging and fact tables current."""
