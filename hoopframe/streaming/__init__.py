"""Structured Streaming versions of the feature and resolution jobs.

Both jobs read their input table as a file stream, so new files dropped into
the input folder are picked up by the next trigger, and both keep their
progress in a checkpoint under the shared checkpoint folder: a stopped job
restarted on the same folder continues where it left off.
"""

from hoopframe.streaming.features import game_features_incremental, game_features_incremental_job
from hoopframe.streaming.lookups import lookup_stream_resolution, lookup_stream_resolution_job

__all__ = [
    "game_features_incremental",
    "game_features_incremental_job",
    "lookup_stream_resolution",
    "lookup_stream_resolution_job",
]
