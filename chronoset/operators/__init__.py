"""DataFrame-to-DataFrame building blocks of the mining pipeline."""
