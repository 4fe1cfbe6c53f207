"""tessera: movie-rating, chat-log, mail, campaign and small-ML analytics on Spark.

Packages:
  sources    -- declared schemas, raw-format readers, table publishing
  functions  -- column expressions (tokenizers, parsers, hash sampling)
  operators  -- DataFrame-in, DataFrame-out building blocks
  plans      -- whole jobs over a folder of input tables
  streaming  -- Structured Streaming ingestion and running counts
"""
