"""Landing, versioned history and sinks."""
