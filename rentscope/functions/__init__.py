"""Column expressions: UTC calendar keys, durations, landed-text conversion."""
