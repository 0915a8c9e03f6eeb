"""caudal: Spark jobs for remotely read water meters.

The package turns vendor export files and JSON message logs into typed tables:
hourly register readings, alarms, the radio-network topology and vendor
records, plus the analytics built on them.  Every job is a DataFrame
transformation, shared by batch runs and Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
