"""Run Structured Streaming queries as jobs that can be stopped and resumed."""
