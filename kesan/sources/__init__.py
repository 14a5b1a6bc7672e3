"""Sources and sinks: input tables, file listing filters, sheet snapshots
and the per-event zone writers."""
