"""DataFrame-to-DataFrame operators: rollup, assignment, bucket metrics, statistics."""
