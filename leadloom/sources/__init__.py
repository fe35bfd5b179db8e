"""Data sources and sinks: landing directories, input tables and the warehouse."""
