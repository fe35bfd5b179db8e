"""Adapters for running user-supplied sentence encoders, language models and other services inside Spark tasks."""
