"""tidemark: keyed event processing on Spark DataFrames.

Running aggregates per key, tumbling, sliding, session and count windows,
windowed joins, exclusion lists, grouped SQL, trade reports and price-move
alerts, for batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
