"""Streaming job definitions.

Each job is a function that takes a `Job` and its input streams, declares the outputs and
returns a readable result. Nothing runs until the job is started.
"""
