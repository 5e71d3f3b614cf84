"""Writers: text lines, atomic table snapshots and idempotent per-batch logs."""
