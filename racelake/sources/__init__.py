"""Sources and sinks: landed responses, live fetching and table writes."""
