"""Readers for stored tables, storage notices and intake files; writers for outputs."""
