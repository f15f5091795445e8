"""Streaming jobs that incrementally update tables from incoming files.

Each call processes the files that arrived since the previous call, then returns. Progress and state
are stored in Spark checkpoints. Late rows must never be dropped, so there are no watermarks: state
holds one small entry per sale, account, total or distinct row.
"""
