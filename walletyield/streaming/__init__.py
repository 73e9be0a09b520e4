"""Structured Streaming jobs over the movement feed.

Each job reads files as they arrive (``readStream`` with a declared schema),
keeps its progress in a checkpoint folder and maintains a Parquet result
table.  A micro-batch stores only its own part of the result, under its
number, and reading merges the parts.  A batch replayed after a restart
overwrites its part: results are exactly once.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference statement ``<name>.sql`` kept beside the streaming jobs."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
