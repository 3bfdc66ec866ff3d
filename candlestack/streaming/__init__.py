"""Structured Streaming jobs: curation, winners, candles, indicators,
file audits and arrival merges kept current as rows arrive."""

__all__ = [
]
