"""The jobs a user runs: feature tables, exports, table rules, audits and estimates."""
