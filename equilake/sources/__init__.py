"""Readers and normalizers of landed inputs: vendor payloads, CSV lines, bus records."""
