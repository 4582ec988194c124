"""Models trained on data profiles. Each is fitted and saved, then loaded for scoring."""
