"""The jobs driven by Structured Streaming micro-batches."""
