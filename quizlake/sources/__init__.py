"""Sources and sinks: table scans, message streams, append and overwrite sinks."""
