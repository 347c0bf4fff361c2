"""DataFrame operators: cleaning rules, features, and the skew-safe building blocks of all jobs."""
