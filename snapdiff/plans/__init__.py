"""Entity specs and the runnable jobs over a folder of tables: deltas, the
diff's individual steps, the reconcile job, next states, snapshot history,
quality reports, CRM records, catalog reads and streams."""
