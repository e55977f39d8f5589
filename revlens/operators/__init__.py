"""Table-level operators: conforming, de-duplication, version merging, audits."""
