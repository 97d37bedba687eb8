"""Readers for the landed tables and topics, batch and streaming."""
