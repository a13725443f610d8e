"""Feature preparation, classifier training, model selection and scoring."""
