"""Structured Streaming jobs over the utterance change log."""

from dramatis.streaming.arrivals import daily_arrivals_stream, daily_change_counts

__all__ = ["daily_arrivals_stream", "daily_change_counts"]
