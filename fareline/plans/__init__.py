"""Table writers and multi-step runs: full and incremental refresh, audit and publish."""
