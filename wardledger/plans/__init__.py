"""End-to-end scheduled jobs: backups, reports and incremental loads. Each is safe to rerun."""
