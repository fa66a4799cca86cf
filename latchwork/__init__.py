"""Account, login and fraud analytics on Spark SQL and Structured Streaming."""
