"""DataFrame operators for profiling rating matrices and scoring, evaluating or refitting models."""
