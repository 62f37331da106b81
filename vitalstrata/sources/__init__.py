"""Readers for the input tables, and parsers that convert each provider's payloads into typed rows."""
