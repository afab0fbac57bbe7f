"""Structured Streaming jobs that incrementally update tables as files arrive.

Forecasts and readings can arrive weeks late and must still be processed, so no watermarks are used.
Unbounded state is therefore stored in tables clustered by time, and each micro-batch reads back
only the days it affects.
"""
