"""Structured Streaming jobs over the behaviour message topics: decoding,
per-batch rating sums, live scoring, neighbour lookup and model refresh."""
