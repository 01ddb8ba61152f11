"""The warehouse's jobs composed from operators: silver, gold, reports, analytics, audits."""
