"""Structured Streaming jobs that incrementally update stored results as samples, annotations and files arrive.

Packets can arrive hours late and must still be processed, so no job uses a watermark. Each ``start_*`` function takes
streaming DataFrames and a folder and returns the running query; the matching ``read_*`` returns the current result.
"""
