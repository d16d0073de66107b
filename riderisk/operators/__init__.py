"""DataFrame-to-DataFrame building blocks of the ride-risk pipeline."""
