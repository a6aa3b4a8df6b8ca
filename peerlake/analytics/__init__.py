"""Additional analytics for study progress, peer reviews and campus attendance."""
