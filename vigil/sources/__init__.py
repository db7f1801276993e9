"""Readers for the project tables and the JSON documents inside them."""
