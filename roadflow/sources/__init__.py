"""Table, file and message-stream sources and sinks."""
