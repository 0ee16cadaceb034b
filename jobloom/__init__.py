"""jobloom: Spark jobs that turn archives of captured job-board pages into clean,
deduplicated, merged tables and exports."""

__version__ = "0.1.0"
