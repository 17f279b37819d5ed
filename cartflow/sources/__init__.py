"""Sources and sinks: tables, CSV folders and the event topic."""
