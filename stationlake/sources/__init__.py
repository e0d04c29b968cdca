"""Sources and sinks: input tables, fetch payloads, the raw zone and exports."""
