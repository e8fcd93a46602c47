"""Message feeds and durable sinks."""
