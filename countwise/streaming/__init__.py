"""Stream jobs: Structured Streaming queries whose micro-batches write
idempotent per-epoch outputs, so a restarted query neither loses nor repeats rows."""
