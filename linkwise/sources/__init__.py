"""Sources and sinks: the landed feed, the ledger, the numbering plan, CSV landing and the table store."""
