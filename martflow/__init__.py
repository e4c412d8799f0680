"""Build, check, publish and monitor data marts with PySpark."""

__version__ = "0.1.0"
