"""Jobs that modify stored tables. Each follows the write-audit-publish pattern."""
