"""Sources and sinks: input tables, landing directories, the staging table and the tile store."""
