"""Pipelines that compose operators into tables: build, release, incremental loads and snapshots."""
