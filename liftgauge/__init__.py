"""Marketing performance analysis and data-quality audits as Spark jobs."""

__version__ = "0.1.0"
