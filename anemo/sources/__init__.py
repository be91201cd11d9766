"""Readers and writers: log files, the telemetry topic, tables and exports."""
