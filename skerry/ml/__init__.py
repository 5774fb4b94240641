"""Classification with MLlib: data preparation, training, model selection, persistence, scoring and evaluation."""
