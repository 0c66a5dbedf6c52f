"""Structured Streaming jobs that keep warehouse tables up to date.

Every job takes a stream, the warehouse and a trigger `interval` such as "30 seconds". Without an
interval it processes all available data and stops. Either way it resumes from its checkpoint.
"""
