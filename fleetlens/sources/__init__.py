"""Sources and sinks: the lake, the message broker, expense files, databases, reports."""
