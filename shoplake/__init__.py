"""Spark jobs for e-commerce events: ingestion, data lake storage, quality checks, reporting and monitoring."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
