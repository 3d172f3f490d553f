"""legtrace: stolen-asset tracing over blockchain transfer exports, on Spark.

The library reads vendor transfer exports, normalizes them into one table of
transfer legs, parses investigators' label text, matches label entries to the
legs they describe, allocates traced value, numbers thefts, pairs cross-chain
movements and serves report and quality tables. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
