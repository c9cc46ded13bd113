"""DataFrame-to-DataFrame jobs: tokens, labels, the model, scoring, grading."""
