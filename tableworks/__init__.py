"""tableworks: ingest, clean, profile, reshape and report on Spark DataFrames.

Every operator is a plain function from DataFrame(s) to a DataFrame, so it
composes with ``df.transform`` and leaves planning to Catalyst.  Jobs that
stitch operators into reports live in ``tableworks.plans``; streaming
variants live in ``tableworks.streaming``.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
