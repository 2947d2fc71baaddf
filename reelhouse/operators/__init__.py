"""DataFrame operators: catalogue analytics, fetch outcomes, batches, runs, sketches, numbering."""
