"""Table readers, CSV sources and sinks, and the raw export parser."""
