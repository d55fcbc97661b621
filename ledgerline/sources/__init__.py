"""Sources and sinks: tables, the transaction topic and the catalog."""
