"""Structured Streaming jobs. Each takes a streaming DataFrame and a checkpoint, and returns the started query.

By default a job processes all available data and stops, which suits scheduled runs; with ``interval`` it
keeps running. In both modes, restarting from the checkpoint neither loses nor duplicates rows. Late events
are never dropped, so no job sets an event-time watermark.
"""
