"""Sources and sinks: the project's tables, queue messages and the JSON raw zone."""
