"""tessera: identity-risk, graph and analytics jobs expressed as Spark DataFrame plans.

Sub-packages:
    sources    -- table loading, lenient text parsing, bus-message decoding, sinks
    functions  -- column expressions (titles, timestamps, fingerprints, phone restore, ...)
    operators  -- reusable DataFrame operators (relational, graph, statistics, features, metrics)
    streaming  -- Structured Streaming jobs that turn bus messages into identity links
    plans      -- the named jobs: each takes (spark, data_dir) and returns a DataFrame
"""

__version__ = "0.1.0"
