"""Training, scoring, evaluation and export for the pump classifier and the volume regressor."""
