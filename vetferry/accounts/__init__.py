"""Financial reconciliation reports that bookkeepers use to sign off a migration."""
