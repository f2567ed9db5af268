"""Models trained on the journal and the log."""
