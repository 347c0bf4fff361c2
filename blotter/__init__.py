"""Clean, profile and classify police incident reports on Apache Spark."""
