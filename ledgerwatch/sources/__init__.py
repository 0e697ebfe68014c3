"""Log sources and sinks: envelope reads (batch and stream) and writers."""
