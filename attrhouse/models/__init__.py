"""Models trained on client attributes. Both training and scoring are distributed."""
