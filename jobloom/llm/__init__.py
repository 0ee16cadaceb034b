"""Jobs that turn a table of raw texts into training data for language models."""
