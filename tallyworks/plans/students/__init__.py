"""Jobs that build exam score models from student questionnaire data."""
