"""Structured Streaming jobs: trade bars and alerts, order books, landing sinks, breadth and news."""
