"""Structured Streaming jobs. They share their logic with the batch operators."""
