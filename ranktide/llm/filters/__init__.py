"""Document filters based on quality, host and toxicity."""
