"""Row-level Spark SQL expression strings for operators and jobs to compose."""
