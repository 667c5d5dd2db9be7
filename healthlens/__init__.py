"""Spark jobs that turn database-server health logs into a per-sample report.

The input is one row per exported event (server, session, file, event XML).
The jobs select event files, filter event feeds by name and time, flatten the
diagnostics XML into metric tables, and join them into one report row per
server and sample minute, with an incrementally loaded history table.
"""
