"""Matrix sources and sinks: text, CSV, folders, stored tables and the random generator."""
