"""Sources and sinks: the landing catalogue, sample tables, result files."""
