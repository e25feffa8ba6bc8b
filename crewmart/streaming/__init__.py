"""Structured Streaming jobs for extracts that arrive file by file or record by record.

Late records are always accepted, so there are no watermarks. Per-record and per-employee state is
kept in warehouse tables, because a state store would grow without bound.
"""
