"""Column expressions for text formats, dates and times, metrics and push event payloads."""
