"""Structured Streaming jobs over message streams.

``jobs`` builds and starts the streaming queries from a streaming DataFrame and output
folders; ``runs`` replays a folder of tables through them and reads the results back.
"""
